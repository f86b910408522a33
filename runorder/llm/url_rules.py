"""Allow and block rules for URLs, matched by a sort-merge range join.

With its labels reversed, a host sorts next to its subdomains: all that a rule
covers lies in one interval that starts at the rule. Rules and URLs are sorted
together and read once; a stack holds the rules whose interval is open, each
inside the one below it, so the closest rule is found from the top.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from runorder.llm.common import table

PART_ROWS = 20_000
MAX_PARTS = 10_000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path without query and fragment; empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), LETTERS, LETTERS.lower()), F.regexp_extract(url, pattern, 2)


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: the keys of subdomains begin with their parent's."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def match_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    A rule (host, path, verdict) covers its host and all subdomains, where the URL's path starts with its own.
    The longest host wins, then the longest path. Without a rule, ``rule`` and ``verdict`` are null.
    """
    host, path = host_and_path(F.col(url))
    urls = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"))
    # Whole numbers travel as text: beside a null, pandas would turn them into floats, which are inexact above 2^53.
    id_type = urls.schema["id"].dataType
    carried = "string" if isinstance(id_type, IntegralType) else id_type.simpleString()
    urls = urls.withColumn("key", reversed_host(F.col("host"))).withColumn("tie", F.xxhash64("id", "path"))
    # Where to cut the sorted URLs: from a bounded sample. Equal hosts are cut by hash, so a hot host is shared out.
    parts = min(MAX_PARTS, -(-urls.count() // PART_ROWS))
    sample = sorted(map(tuple, urls.select("key", "tie").orderBy(F.rand(1)).limit(20 * parts).collect())) if parts > 1 else []
    cuts = [sample[len(sample) * i // parts] for i in range(1, parts)]

    @F.pandas_udf("int")
    def part_of(keys: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, pair) for pair in zip(keys, ties)], index=keys.index, dtype="int32")

    @F.pandas_udf("array<int>")
    def parts_of(keys: pd.Series) -> pd.Series:
        last = chr(0x10FFFF)
        return keys.map(lambda k: list(range(bisect_left(cuts, (k, -2**63)), bisect_right(cuts, (k + last, 2**63)) + 1)))

    marks = rules.select(F.explode(parts_of(reversed_host(F.col("host")))).alias("part"), reversed_host(F.col("host")).alias("key"),
                         F.lit(0).alias("kind"), F.length("path").alias("depth"), F.col("host"), F.col("path"), F.col("verdict"))
    rows = urls.select(part_of("key", "tie").alias("part"), "key", F.lit(1).alias("kind"), F.lit(0).alias("depth"), "host", "path",
                       F.col("id").cast(carried).alias("id"))
    both = rows.unionByName(marks, allowMissingColumns=True)

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part, stack = row.part, []
                while stack and not row.key.startswith(stack[-1][0]):
                    stack.pop()
                if row.kind == 0:
                    stack.append((row.key, row.path, row.host + row.path, row.verdict))
                else:
                    found.append(next(((r[2], r[3]) for r in reversed(stack) if row.path.startswith(r[1])), (None, None)))
            if found:
                yield batch[batch["kind"] == 1][["id", "host", "path"]].assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])

    ordered = both.repartition("part").sortWithinPartitions("part", "key", "kind", "depth")
    found = ordered.mapInPandas(sweep, f"id {carried}, host string, path string, rule string, verdict string")
    return found.withColumn("id", F.col("id").cast(id_type))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used; one without a rule may."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    found = match_urls(table(spark, folder, "pages"), rules)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
