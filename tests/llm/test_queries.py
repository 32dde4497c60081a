"""The columns of the stored-table queries, worked out plainly from the texts.
Texts, addresses and keys are made up for the test."""

import re
import tempfile
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from slotwise.llm import queries
from slotwise.llm.bpe_vocabulary import tokenizer_path
from slotwise.llm.simhash import fingerprint


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    import random

    source = random.Random(1)
    words = ["river", "stone", "cloud", "ämne", "日本", "tree", "glass", "north", "quiet", "lamp"]
    made = [" ".join(source.choices(words, k=source.randrange(5, 60))) for _ in range(60)]
    made[3] = "write to ann.b@mail.example.com or +49 30 123456-78, from 10.0.0.1 and 300.1.1.1"
    made[4] = "card 4111 1111 1111 1111 and not 4111 1111 1111 1112"
    made[5] = made[6] = 'token = "0123456789abcdef0123456789abcdef"'
    return made + [None, "", "word " * 3000]


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = tempfile.mkdtemp(prefix="corpus-tables-")
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        path + "/documents.parquet"
    )
    labels = [(i, i % 2, i % 3 == 0) for i in range(60)]
    spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id bigint, quality int, toxic int").write.parquet(
        path + "/labels.parquet"
    )
    return path


def result(spark, folder, query, columns):
    df = query(spark, folder)
    assert df.dtypes[: len(columns)] == columns
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_fingerprints_are_hex(spark, folder, texts):
    rows = result(spark, folder, queries.similar_documents, [("doc_id", "bigint"), ("fingerprint", "string"), ("component_id", "bigint")])
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{fingerprint(t) % 2**64:016x}" for i, t in enumerate(texts)}
    assert rows[6].component_id == 5 and rows[61].component_id == 60


def test_scores_of_held_out_documents(spark, folder, texts):
    columns = [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = result(spark, folder, queries.quality_scores, columns)
    assert {i: r.held_out for i, r in rows.items()} == {i: crc32(str(i).encode()) % 4 == 2 for i in range(len(texts))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())


def test_tokens(spark, folder, texts):
    columns = [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    counts = result(spark, folder, queries.token_counts, columns)
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(counts[i]) == (i, len((text or "").encode()), n, n > 1024)
    columns = [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    coded = result(spark, folder, queries.token_round_trip, columns)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(coded[i]) == (i, len(ids), digest(" ".join(map(str, ids))), digest(decoded))


def test_shards(spark, folder, texts):
    columns = [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"), ("slot", "bigint")]
    rows = result(spark, folder, queries.balanced_shards, [*columns, ("grown_shard", "int")])
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert tuple(rows[i])[1:4] == (len(data) + 8, crc32(data), "bytes")
    for shard in {r.shard for r in rows.values()}:
        places = sorted(r.slot for r in rows.values() if r.shard == shard)
        assert 0 <= shard < 24 and places == list(range(len(places)))


def test_personal_data_and_secrets(spark, folder, texts):
    names = ["n_email", "n_ip", "n_card", "n_phone"]
    columns = [("doc_id", "bigint"), *((n, "bigint") for n in names), ("base_sha256", "string"), ("spans", "string")]
    rows = result(spark, folder, queries.personal_data_spans, columns)
    mail, phone, ip = (texts[3].index(s) for s in ("ann", "+49", "10."))
    base = f"email:{mail}:{mail + 22},ip:{ip}:{ip + 8},phone:{phone}:{phone + 16}"
    assert tuple(rows[3])[1:6] == (1, 1, 0, 1, digest(base))
    assert tuple(rows[4])[1:6] == (0, 0, 1, 0, digest("card:5:24"))
    assert tuple(rows[60])[1:] == (0, 0, 0, 0, digest(""), "")

    columns = [("doc_id", "bigint"), *((n, "bigint") for n in ("n_assign", "n_access", "n_hex")), ("base_sha256", "string")]
    rows = result(spark, folder, queries.secret_spans, [*columns, ("spans", "string")])
    spans = "assign:0:41,hex:9:41"
    assert tuple(rows[5])[1:] == (1, 0, 1, digest(spans), spans, 2)
    assert tuple(rows[60])[1:] == (0, 0, 0, digest(""), "", 0)


def test_middle_filling_gives_the_text_back(spark, folder, texts):
    columns = [("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint")]
    rows = result(spark, folder, queries.middle_filling_examples, [*columns, ("output_sha256", "string"), ("restored_sha256", "string")])
    for i, text in enumerate(texts):
        assert rows[i].n == len(re.findall("[A-Za-z]+|[^A-Za-z]", text or ""))
        assert rows[i].restored_sha256 == digest(text or "")
        assert (rows[i].output_sha256 == digest(text or "")) == (rows[i].form == "plain")


def test_filter_audit_covers_every_part_and_order(spark, folder):
    df = queries.filter_interactions(spark, folder)
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert df.dtypes == [("part", "string"), ("filter_order", "string"), ("step", "int"), *((c, "bigint") for c in counts)]
    assert {(r.part, r["count"]) for r in df.groupBy("part").count().collect()} == {("", 600), ("de", 600), ("en", 600)}
