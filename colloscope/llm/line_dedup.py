"""Removes boilerplate lines: lines that stand on many different sites.

For each distinct line a HyperLogLog sketch estimates on how many sites it stands.  Sketches
have a bounded size and merge, so a line that fills a third of the corpus is summed up
before the shuffle.  Lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloscope.llm.tables import stored

SKETCH_BITS = 10
# Three standard errors of a sketch with 2^SKETCH_BITS registers.
NEAR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column, min_chars: int) -> Column:
    """A hash of a line without surrounding blanks, tabs and carriage returns; null for a short one without a letter."""
    trimmed = _trimmed(line)
    return F.when((F.length(trimmed) >= min_chars) | trimmed.rlike(r"\p{L}"), F.xxhash64(trimmed))


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r"))


def sites_needed(line: Column, min_sites: int, min_chars: int, all_sites: int) -> Column:
    """On how many of all sites a line must stand to be boilerplate: the shorter it is, the sooner it repeats by chance."""
    length = F.greatest(F.length(_trimmed(line)), F.lit(1))
    needed = F.least(F.ceil(F.lit(min_sites * min_chars) / length), F.lit(all_sites))
    return F.greatest(F.lit(min_sites), needed).cast("int")


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """The line_hash values of `lines` (site, line_hash, min_sites) with at least `min_sites` sites, each once."""
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = stored(lines.where("site is not null").groupBy("line_hash").agg(sites.alias("sites"), F.max("min_sites").alias("min_sites"))
                    .where(F.col("sites") >= F.col("min_sites") * (1 - NEAR)), "line-spread")
    is_near = F.col("sites") <= F.col("min_sites") * (1 + NEAR)
    near = spread.where(is_near).select("line_hash")
    exact = (lines.join(near, "line_hash", "left_semi").distinct().groupBy("line_hash", "min_sites")
             .agg(F.count("site").alias("sites")).where("sites >= min_sites"))
    return spread.where(~is_near).select("line_hash").unionByName(exact.select("line_hash"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10, min_chars: int = 20) -> DataFrame:
    """Every row of `docs` (doc_id, text, and a column that names its site) without boilerplate lines.

    A line is boilerplate if it stands, but for surrounding blanks, tabs and carriage returns, in texts of at least
    `min_sites` different sites.  One shorter than `min_chars` needs more, in proportion: twice as many at half the
    length, but never more sites than there are.  Short lines without a letter, such as brackets and blank lines, give
    a text its form and stay.  The other lines keep their order and form.  A column removed_lines counts what went; one
    of that name is replaced.  Null texts stay null; rows without a site add to no line's spread but are cleaned too;
    repeated rows stay repeated, and an empty table stays empty.  A long text takes memory for all its lines.
    """
    docs = docs.drop("removed_lines")
    all_sites = docs.select(site).na.drop().distinct().count()
    lines = docs.select("doc_id", F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("doc_id", "site", line_hash(F.col("line"), min_chars).alias("line_hash"),
                         sites_needed(F.col("line"), min_sites, min_chars, all_sites).alias("min_sites")).where("line_hash is not null")
    boilerplate = stored(boilerplate_lines(lines.select("site", "line_hash", "min_sites")), "boilerplate")

    found = (lines.select("doc_id", "line_hash").join(boilerplate, "line_hash", "left_semi")
             .groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set("line_hash").alias("found_lines")))
    # The whole row travels as one column, so that no name of its own is in the way.
    text = F.col("row.text")
    joined = docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id").eqNullSafe(F.col("found_in")), "left")
    is_found = lambda line: F.coalesce(F.array_contains("found_lines", line_hash(line, min_chars)), F.lit(False))
    all_lines = F.split(text, "\n")
    kept = F.when(F.col("found_lines").isNull(), text).otherwise(
        F.array_join(F.filter(all_lines, lambda line: ~is_found(line)), "\n"))
    removed = F.when(F.col("found_lines").isNull(), 0).otherwise(F.size(F.filter(all_lines, is_found)))
    cleaned = joined.select("row", kept.alias("kept"), removed.alias("removed"))
    return cleaned.select(*[F.col("kept" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns], F.col("removed").alias("removed_lines"))
