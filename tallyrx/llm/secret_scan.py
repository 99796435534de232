"""Find secrets in every historical version of a corpus, scanning each content once.

Versions are content-addressed: equal texts are one blob, whatever path or time they come from. A
ledger, a Parquet folder that outlives the run, holds one row for each pair of blob and rule
version that was scanned. A run scans only the pairs that the ledger lacks, adds them, and joins
the findings back to all paths. A changed rule gets a new version and so scans old blobs again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.llm.columns import whole_text
from tallyrx.session import ship_package


class Rule(NamedTuple):
    """Matches of ``pattern`` count when ``group`` has at least ``least`` characters.

    ``hints`` are lower-case strings of which a text must hold one for the pattern to match.
    """

    kind: str
    version: int
    pattern: str
    least: int = 1
    group: int = 0
    span: int = 0
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which findings that start at the same character are listed.
RULES = (
    Rule("assign", 1, r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, 0,
         ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 16, hints=("akia",)),
    # A run of hexadecimal digits can't hold a longer one, so the least length may stand in the pattern.
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("private key-----",)),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hints=("eyj",)),
    # Tried once per run of scheme characters, so that a very long run takes no longer than its length.
    Rule("url_login", 2, r"(?<![a-z0-9+.-])[0-9+.-]*+([a-z][a-z0-9+.-]*+://[^\s/:@]+:[^\s/:@]+@)", span=1, hints=("://",)),
)
LEDGER = "blob string, rule string, starts array<int>, ends array<int>"


def find_spans(text: str, rules: Sequence[Rule] = RULES) -> dict[str, list[tuple[int, int]]]:
    """Per rule name, the leftmost matches that don't overlap, as characters from start to before end."""
    small = text.lower()
    return {rule.name: [m.span(rule.span) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
            if not rule.hints or any(hint in small for hint in rule.hints) else [] for rule in rules}


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, empty if there is none yet; a pair that was written twice counts once."""
    try:
        found = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], LEDGER)
    return found.dropDuplicates(["blob", "rule"])


def scan_unseen(versions: DataFrame, ledger_path: str, text_col: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan the pairs of blob and rule version that the ledger lacks, and add them to it."""
    names = [rule.name for rule in rules]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(blob, name, [s for s, _ in spans], [e for _, e in spans])
                    for blob, text, missing in zip(batch["blob"], batch["text"], batch["missing"])
                    for name, spans in find_spans(text, [rule for rule in rules if rule.name in set(missing)]).items()]
            yield pd.DataFrame(rows, columns=["blob", "rule", "starts", "ends"])

    text = whole_text(text_col)
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    seen = (read_ledger(versions.sparkSession, ledger_path).filter(F.col("rule").isin(names))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    missing = F.array_except(F.array(*map(F.lit, names)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = blobs.join(seen, "blob", "left").select("blob", "text", missing.alias("missing")).filter(F.size("missing") > 0)
    unseen.mapInPandas(scan, LEDGER).write.mode("append").parquet(ledger_path)


def find_secrets(versions: DataFrame, ledger_path: str, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` without its text, with ``blob`` and ``findings``: (kind, start, end) by start, then by rule.

    ``versions`` has one row per path and version; repeated rows each get their findings. A null
    text counts as empty. An empty table leaves the ledger as it is and gives an empty result.
    """
    ship_package(versions.sparkSession)
    scan_unseen(versions, ledger_path, text_col, rules)
    kinds = F.array(*[F.lit(rule.name) for rule in rules])
    span = F.posexplode(F.arrays_zip("starts", "ends"))
    spans = (read_ledger(versions.sparkSession, ledger_path).filter(F.col("rule").isin([rule.name for rule in rules]))
             .select("blob", F.array_position(kinds, F.col("rule")).alias("place"), F.split_part("rule", F.lit("@"), F.lit(1)).alias("kind"), span.alias("at", "span")))
    found = spans.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        F.col("span.starts").alias("start"), "place", F.col("span.ends").alias("end"), "kind"))).alias("__found"))
    paths = versions.withColumn("blob", F.sha2(whole_text(text_col), 256)).drop(text_col)
    findings = F.transform(F.coalesce("__found", F.array().cast(found.schema["__found"].dataType)),
                           lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return paths.join(found, "blob", "left").withColumn("findings", findings).drop("__found")
