"""What visitors look for, whatever way they spell it, and corrections for rare misspellings."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import search_phrase
from clickscope.session import cut_lineage
from clickscope.sources import tables as T

PAGE_SUFFIX = ".htm"
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_SPACES = re.compile(" +")


def _decode(run: re.Match) -> str:
    try:
        return bytes.fromhex(run[0].replace("%", "")).decode()
    except UnicodeDecodeError:
        return run[0]


def plain_query(phrase: str) -> str:
    """A search phrase without encoding, accents, case, hyphens and surplus spaces.

    Escapes are decoded one run at a time; a run that is not valid UTF-8 stays as it is.
    """
    text = _ESCAPES.sub(_decode, phrase.replace("+", " ")).replace("-", " ")
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return _SPACES.sub(" ", unicodedata.normalize("NFC", letters).lower().replace("đ", "d")).strip(" ")


def phrase_totals(tracking: DataFrame) -> DataFrame:
    """Searches per phrase as typed; what follows the page's suffix in the URL is ignored."""
    end = F.instr("uri", PAGE_SUFFIX)
    page = F.when(end > 0, F.substring("uri", F.lit(1), end + F.lit(len(PAGE_SUFFIX) - 1)))
    phrases = tracking.where(F.col("uri").contains(PAGE_SUFFIX)).select(search_phrase(page).alias("phrase"))
    return phrases.where("phrase is not null").groupBy("phrase").agg(F.count("*").alias("searches"))


def merge_spellings(totals: DataFrame) -> DataFrame:
    """Searches and spellings per query. Each different phrase is made plain once, however often it is searched."""

    @F.pandas_udf("string")
    def plain(phrases: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in phrases:
            yield part.map(plain_query)

    queries = totals.select(plain("phrase").alias("query"), "searches")
    return queries.groupBy("query").agg(F.sum("searches").alias("searches"), F.count("*").alias("spellings"))


def search_demand_by_query(spark: SparkSession, tables: str) -> DataFrame:
    """Searches per query over all days, with all its spellings counted together."""
    return merge_spellings(phrase_totals(T.tracking(spark, tables)))


def _without_each(text: str) -> F.Column:
    """The text without its first, second, ... character."""
    places = F.sequence(F.lit(1), F.length(text))
    rest = lambda i: F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.length(text)))
    return F.transform(places, rest)


def _key(kind: str, text: F.Column, place: F.Column | None = None) -> F.Column:
    """A short key for one form of a query; long queries have many long forms."""
    return F.md5(F.concat(F.lit(kind), place.cast("string") if place is not None else F.lit(""), F.lit(":"), text))


def suggest_spellings(queries: DataFrame, factor: int = 10) -> DataFrame:
    """For each query, the most searched one that is a character away and has ``factor`` times its searches.

    Two queries are one replaced character apart if they are equal without the character at
    the same place, and one inserted or deleted apart if one is equal to the other without a
    character. Each such form keeps only its most searched query, so queries are never
    compared with each other, and a form that many share costs one row. Ties go to the first
    query in code-point order. ``factor`` must be above 1.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    known = cut_lineage(queries.where("query <> ''").select("query", "searches"))
    shorter, itself = _without_each("query"), F.array(F.col("query"))
    replaced = F.transform(shorter, lambda text, i: _key("replaced", text, i))
    forms = lambda added, removed: F.array_distinct(
        F.concat(replaced, F.transform(added, lambda t: _key("added", t)), F.transform(removed, lambda t: _key("removed", t)))
    )
    # A correction has at least ``factor`` searches itself.
    offers = known.where(F.col("searches") >= factor).select("query", "searches", F.explode(forms(shorter, itself)).alias("form"))
    best = F.min(F.struct((-F.col("searches")).alias("order"), "query")).alias("best")
    offers = cut_lineage(offers.groupBy("form").agg(best))
    asked = known.select("query", "searches", F.explode(forms(itself, shorter)).alias("form"))
    found = asked.join(offers, "form").where(-F.col("best.order") >= factor * F.col("searches"))
    chosen = found.groupBy("query", "searches").agg(F.min("best").alias("best"))
    return chosen.select("query", F.col("best.query").alias("suggestion"), "searches", (-F.col("best.order")).alias("suggestion_searches"))


def spelling_suggestions(spark: SparkSession, tables: str, factor: int = 10) -> DataFrame:
    """Corrections for queries that are likely misspelt."""
    return suggest_spellings(search_demand_by_query(spark, tables), factor)
