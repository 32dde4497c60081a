"""DataFrame -> DataFrame steps of the reporting jobs."""
