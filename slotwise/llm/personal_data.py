"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict formats are always taken. Beside them, generous generators propose
spans that may overlap and may be anything, such as phone numbers without a
country code or written-out mail addresses. Boosted trees judge each proposal
by its format and by the words around it, and a threshold calibrated for each
kind decides what is added. Every step runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import settle

KINDS = ("email", "ip", "card", "phone")

# The strict formats. Possessive quantifiers and the checks for what stands
# before a match keep long runs of the same signs from being read again and
# again; they do not change what is matched.
_EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# The generous formats: runs of digits with separators, and mail addresses
# with words or brackets in place of their signs.
_NUMBER = r"(?<![0-9A-Za-z+.@-])\(?[0-9][0-9 ().-]{5,24}[0-9](?![0-9A-Za-z@])"
_WRITTEN_MAIL = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at )"
    r" ?[a-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[a-z0-9-]{1,63}){1,5}"
)

# Words near a span that speak for a kind, in the languages of the texts.
_CUES = {
    "phone_cue": r"(?i)phone|call|fax|mobile|tel\b|tel[.:]|tél|telef|anruf|llam",
    "card_cue": r"(?i)card|visa|credit|carte|karte|tarjeta",
    "mail_cue": r"(?i)mail|contact|write|reach|kontakt|correo|courriel",
    "other_cue": r"(?i)order|version|isbn|item|date|from|page|total|invoice|part|serial",
}

CONTEXT = 30
PRECISION = 0.95

_SPANS = "array<struct<kind:int,start:int,end:int,match:string>>"


def spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches of ``pattern`` with their places in code points."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["match"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["match"].alias("match")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    steps = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    return F.aggregate(
        F.filter(steps, lambda step: step["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
        add,
        lambda state: state["spans"],
    )


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a text of digits has a valid check digit at its end."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, 1).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _small_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    ))


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)


def strict_spans(text: Column) -> Column:
    """Spans of the strict formats, by kind and then by place.

    Matches are taken from the left and do not overlap within a kind. Those
    that fail a check are dropped: parts of an IP address are at most 255,
    cards have 16 to 19 digits and a valid check digit, phones 8 to 15 digits.
    """
    none = F.array().cast(_SPANS)
    found = (
        (F.contains(text, F.lit("@")), _EMAIL, lambda match: F.lit(True)),
        (text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), _IP, _small_parts),
        (text.rlike(r"[0-9](?:[ -]?[0-9]){15}"), _CARD, _is_card),
        (F.contains(text, F.lit("+")), _PHONE, lambda match: F.length(_digits(match)).between(8, 15)),
    )
    return F.concat(
        *(
            F.when(hint, F.filter(spans(text, pattern, kind), lambda span: valid(span["match"]))).otherwise(none)
            for kind, (hint, pattern, valid) in enumerate(found)
        )
    )


def proposals(text: Column) -> Column:
    """Spans of the generous formats. A run of digits is proposed both as a
    card and as a phone number."""
    none = F.array().cast(_SPANS)
    numbers = F.when(text.rlike(r"[0-9][0-9 ().-]{5}"), spans(text, _NUMBER, KINDS.index("card"))).otherwise(none)
    as_phones = F.transform(
        numbers, lambda span: span.withField("kind", F.lit(KINDS.index("phone")))
    )
    written = F.when(text.rlike(r"(?i)[(\[]at[)\]]| dot "), spans(text, _WRITTEN_MAIL, KINDS.index("email")))
    return F.concat(numbers, as_phones, F.coalesce(written, none))


def _features() -> dict[str, Column]:
    """Format and context features of rows ``(kind, match, before)``."""
    match, digits = F.col("match"), _digits(F.col("match"))
    count = lambda signs: F.length(match) - F.length(F.regexp_replace(match, signs, ""))
    flags = {
        "is_card": F.col("kind") == KINDS.index("card"),
        "is_phone": F.col("kind") == KINDS.index("phone"),
        "check_digit": F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False),
        "bracket": F.startswith(match, F.lit("(")),
        "card_start": digits.rlike("^(?:3[47]|4|5[1-5]|6)"),
        "zero_start": F.startswith(digits, F.lit("0")),
        "phone_groups": match.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        "card_groups": match.rlike(r"^[0-9]{4}[ -][0-9]{4,6}[ -][0-9]{4,5}(?:[ -][0-9]{1,4})?$"),
        "date_like": match.rlike(r"^(?:19|20)[0-9]{2}[ .-]|[ .-](?:19|20)[0-9]{2}$"),
        "written_signs": match.rlike(r"(?i)[(\[](?:at|dot)[)\]]"),
        "written_end": match.rlike(r"(?i)(?:\.|dot[)\]]? ?)(?:com|org|net|edu|de|fr|es|io)$"),
        **{name: F.col("before").rlike(cue) for name, cue in _CUES.items()},
    }
    counts = {"digits": F.length(digits), "dots": count(r"\."), "dashes": count("-"), "spaces": count(" ")}
    return {name: column.cast("double") for name, column in (flags | counts).items()}


def with_features(candidates: DataFrame) -> DataFrame:
    features = _features()
    named = candidates.select("*", *(column.alias(f"f_{name}") for name, column in features.items()))
    assembler = VectorAssembler(inputCols=[f"f_{name}" for name in features], outputCol="features", handleInvalid="keep")
    return assembler.transform(named).drop(*(f"f_{name}" for name in features))


# Invented examples of each kind that the trees learn from: whether it is
# personal data, the words before it, and its format with # for any digit.
_EXAMPLES = (
    ("phone", 1, "call me at|phone|my number is|tel.|mobile", "(###) ###-####|###-###-####|### ### ####|0## #######|0### ######"),
    ("phone", 1, "and|is|or", "(###) ###-####|###-###-####"),
    ("phone", 0, "from|in the years|date|on", "19##-20##|20##-0#-1#|1#.0#.20##|20## 20##"),
    ("phone", 0, "order|version|part|serial|total|and|the", "########|00########|####### ####|#.##.####|#### #### ####|##########|######-##|#### ######## ####"),
    ("phone", 0, "credit card|visa|paid with card|my card|and", "37## ###### #####|4### #### #### ####|5### #### #### ####|################"),
    ("card", 1, "credit card|visa|paid with card|my card", "37## ###### #####|34#############|4### #### #### ####|5### #### #### ####"),
    ("card", 0, "order|version|isbn|invoice|and|the|phone|tel.", "(###) ###-####|978-#-##-######-#|########|20##-0#-1#|#### #### ####|###############|################"),
    ("email", 1, "mail|write to|contact|reach me|and|or", "ann.lee## (at) mail# dot com|joe## at mail# dot org|k.roe# [at] site## [dot] net|amy## (at) host#.com"),
    ("email", 0, "we looked|they met|and|the", "it at once. then|us at home. we|me at noon. and|her at dot stage"),
)
_EXAMPLE_ROWS = 6000


def training_candidates(spark: SparkSession) -> DataFrame:
    """Labelled candidates ``(id, kind, label, match, before)``, made from the
    formats above with digits by a hash of the row number."""
    rows = ", ".join(
        f"({KINDS.index(kind)}, {label}, '{before}', '{formats}')" for kind, label, before, formats in _EXAMPLES
    )
    pick = lambda column, seed: F.get(
        F.split(column, r"\|"), F.pmod(F.xxhash64("id", F.lit(seed)), F.size(F.split(column, r"\|"))).cast("int")
    )
    digit = lambda sign, at: F.when(
        sign == "#", F.pmod(F.xxhash64("id", at), F.lit(10)).cast("string")
    ).otherwise(sign)
    examples = spark.sql(f"SELECT * FROM VALUES {rows} AS examples(kind, label, befores, formats)")
    return (
        examples.withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(_EXAMPLE_ROWS // len(_EXAMPLES)))))
        .withColumn("id", F.xxhash64("id", "kind", "label"))
        .select(
            "id",
            "kind",
            "label",
            F.array_join(F.transform(F.split(pick(F.col("formats"), 1), ""), digit), "").alias("match"),
            pick(F.col("befores"), 2).alias("before"),
        )
    )


def train_judge(spark: SparkSession) -> tuple[GBTClassificationModel, dict[int, float]]:
    """The boosted trees, and for each kind the lowest score whose spans are
    right in ``PRECISION`` of the cases that were kept out of the training."""
    rows = settle(training_candidates(spark).coalesce(2), "labelled-candidates")
    kept_out = F.pmod(F.col("id"), F.lit(4)) == 0
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=4, seed=5)
    model = trees.fit(with_features(rows.where(~kept_out)))
    scored = model.transform(with_features(rows.where(kept_out))).groupBy(
        "kind", F.floor(vector_to_array("probability")[1] * 20).alias("step")
    )
    steps = scored.agg(F.count("label").alias("n"), F.sum("label").alias("good")).collect()  # at most 21 for each kind
    thresholds = {}
    for kind in range(len(KINDS)):
        n = good = 0
        for step in sorted((s for s in steps if s.kind == kind), key=lambda s: -s.step):
            n, good = n + step.n, good + step.good
            if good < PRECISION * n:
                break
            thresholds[kind] = step.step / 20
    return model, thresholds


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, strict, added)`` for every row of ``docs``.

    Both are arrays of ``(kind, start, end)``: ``kind`` counts ``KINDS`` from
    0, places count code points and the end is exclusive. ``strict`` has the
    spans of the strict formats, ``added`` those that the trees judge to be
    personal data and that overlap neither a strict span nor a likelier one.
    Null and empty texts have none. Null ids and repeated rows are kept.
    """
    text = F.coalesce("text", F.lit(""))
    cut = lambda span: F.struct(
        span["kind"].alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        span["match"].alias("match"),
        F.substring(
            text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT))
        ).alias("before"),
    )
    found = settle(
        docs.select("doc_id", strict_spans(text).alias("strict"), F.transform(proposals(text), cut).alias("proposed"))
        .withColumn("row", F.monotonically_increasing_id()),
        "strict-spans",
    )
    bare = lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter("proposed", lambda p: ~F.exists("strict", lambda s: overlap(p, s)))
    candidates = found.select("row", F.explode(free).alias("span")).select("row", "span.*")
    model, thresholds = train_judge(found.sparkSession)
    likely = reduce(
        lambda found, kind: found | ((F.col("kind") == kind) & (F.col("score") >= thresholds[kind])),
        thresholds,
        F.lit(False),
    )
    judged = model.transform(with_features(candidates)).withColumn("score", vector_to_array("probability")[1])
    judged = judged.where(likely).groupBy("row").agg(
        F.collect_list(F.struct("score", "start", "end", "kind")).alias("likely")
    )
    rank = lambda span: F.struct(span["score"], span["start"], span["end"], span["kind"])
    better = lambda a, b: overlap(a, b) & (rank(a) > rank(b))
    best = F.filter("likely", lambda span: ~F.exists("likely", lambda other: better(other, span)))
    added = judged.select(F.col("row").alias("judged_row"), F.array_sort(F.transform(best, bare)).alias("added"))
    return found.join(added, F.col("row") == F.col("judged_row"), "left").select(
        "doc_id",
        F.transform("strict", bare).alias("strict"),
        F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")).alias("added"),
    )
