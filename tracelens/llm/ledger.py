"""Secret scans over every version of every document, each content scanned once.

A ledger table in the shared store holds, for each content address and rule
version, the secrets found there. A scan looks up the contents of all
documents, runs the rules only on those without an entry for the current rules,
appends the new entries and joins the findings back to every document.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.storage import new_folder, read_table

#: Kind, pattern, the group whose length counts, and its least length. The first three are the
#: base rules; the others are published formats of keys and tokens.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
    ("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
)
BASE_KINDS = 3
#: Raise this whenever RULES changes: contents scanned under an older version are then scanned again.
RULE_VERSION = 1

SPANS = "array<struct<start: bigint, kind: int, end: bigint>>"
ENTRY = f"content string, rule_version int, spans {SPANS}"


def _spans(text: Column, kind: int) -> Column:
    """All matches of one rule that are long enough, as character ranges.

    A match starts after all text between the matches before it and after
    those matches themselves.
    """
    _, pattern, group, least = RULES[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    sizes = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("match"),
        F.transform(values, F.length).alias("value"),
    )
    none = F.array().cast(SPANS)

    def step(state: Column, size: Column) -> Column:
        start = state["at"] + size["gap"]
        end = start + F.coalesce(size["match"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        spans = F.when(size["value"] >= least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(sizes, start, step, lambda s: s["spans"])).otherwise(none)


def secret_spans(text: Column) -> Column:
    """The matches of all rules in a text, by start and then in the order of ``RULES``."""
    return F.array_sort(F.concat(*[_spans(text, kind) for kind in range(len(RULES))]))


def _entries(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's entries; one that was never written has none."""
    try:
        return spark.read.schema(ENTRY).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRY)


def scan_secrets(documents: DataFrame, ledger: str, text: str = "text", output: str = "secrets") -> DataFrame:
    """``documents`` with a column of the secrets in each text, kept up in the ledger folder.

    A NULL text counts as empty. Repeated rows stay. A column already named
    ``output`` is replaced. A scan that is repeated after a failure finds the
    contents it had finished; entries written twice are read once.
    """
    spark = documents.sparkSession
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    address = F.sha2(whole.cast("binary"), 256)
    current = F.col("rule_version") == RULE_VERSION
    scanned = _entries(spark, ledger).where(current).select("content")
    # Copies collapse within each task, before contents move.
    contents = documents.select(address.alias("content"), whole.alias("blob")).dropDuplicates(["content"])
    (
        contents.join(scanned, "content", "left_anti")
        .select("content", F.lit(RULE_VERSION).alias("rule_version"), secret_spans(F.col("blob")).alias("spans"))
        .write.mode("append")
        .parquet(ledger)
    )
    entries = _entries(spark, ledger).where(current & (F.size("spans") > 0)).dropDuplicates(["content"])
    found = entries.select(F.col("content").alias("__content"), F.col("spans").alias("__spans"))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != output.lower()]
    return (
        documents.select(*kept, address.alias("__address"))
        .join(found, F.col("__address") == F.col("__content"), "left")
        .select(*kept, F.coalesce("__spans", F.array().cast(SPANS)).alias(output))
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(rule[0]) for rule in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Per document, the number of secrets of each base kind and where all of them are.

    Without a ``ledger`` folder to continue, a new one is started.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    secrets = F.col("secrets")
    scanned = scan_secrets(documents, ledger or new_folder(spark, "secret-ledger")).select("doc_id", "secrets")
    counts = [_count(secrets, kind).alias(f"n_{RULES[kind][0]}") for kind in range(BASE_KINDS)]
    base = spans_text(F.filter(secrets, lambda s: s["kind"] < BASE_KINDS))
    return scanned.select(
        "doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans_text(secrets).alias("spans")
    )
