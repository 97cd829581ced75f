"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit per failed
rule beside the measurements, so that a policy (a named set of rules), a change
of policy, or the effect of leaving a rule out is a bitwise test on the ledger
and never reads the texts again. All of it is DataFrame functions on one row at
a time: nothing is shuffled to measure a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8  # a power of two: window hashes are built by doubling
SPACES = " \t\n\x0b\f\r"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_echo_words", "n_repeat_words"]

# Each rule says what fails a document, as a condition on the measurements. A rule keeps its
# bit for good: new rules go to the end, so that stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 5 and 2 * n_dup_lines > n_lines",
    "echoed_words": "10 * n_echo_words > 3 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

# Versions of the filter. A document is kept if it fails none of its policy's rules.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2025-06": list(RULES),
}
CURRENT_POLICY = "2025-06"


def policy_mask(policy: str) -> int:
    """The bits of the policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _after(column: str, places: int) -> Column:
    """The array from ``places`` entries on."""
    return F.slice(column, places + 1, 1 << 30)


def _with_covered_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words that lie in windows whose hash ``_windows`` holds more than once."""
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.zip_with("_placed", _after("_placed", 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter("_same", lambda pair: pair.isNotNull()))))
    steps = F.zip_with(
        "_starts", _after("_starts", 1), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))
    )
    return (
        rows.withColumn("_placed", F.when(repeats, placed))
        .withColumn("_same", same)
        .withColumn("_starts", starts)
        .withColumn("_steps", steps)
        .withColumn("_covered", F.aggregate("_steps", F.lit(0), lambda total, step: total + step))
        .withColumn("n_repeat_words", F.coalesce("_covered", F.lit(0)).cast("long"))
    )


def measure(documents: DataFrame) -> DataFrame:
    """Add the measurements that the rules use to documents with a ``text``.

    - ``n_words``: runs of characters other than ASCII white space; ``word_chars``: their characters;
    - ``n_symbols``: characters of ``#*$%&|<>``;
    - ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line;
    - ``n_echo_words``: words equal to the word before them;
    - ``n_repeat_words``: words in windows of eight words that the text holds twice or more.

    A null text measures as an empty one: all zero.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(SPACES))
    # Every array that is used more than once gets a projection of its own, which Spark keeps
    # apart; inside one expression it would be built again at each use.
    rows = (
        documents.withColumn("n_symbols", F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", "")))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != ""))
        .withColumn(
            "_words",
            F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")),
        )
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_echoes", F.filter(F.zip_with("_hashes", _after("_hashes", 1), lambda a, b: a == b), lambda e: e))
    )
    # Window hashes by doubling: an entry joined with the one 1, 2, 4 places on covers 2, 4, 8 words.
    reach = 1
    while reach < WINDOW:
        rows = rows.withColumn(
            "_hashes", F.zip_with("_hashes", _after("_hashes", reach), lambda a, b: F.xxhash64(a, b))
        )
        reach *= 2
    windows = F.slice("_hashes", 1, F.size("_words") - (WINDOW - 1))
    rows = rows.withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows))
    return _with_covered_words(rows).select(
        *documents.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_echoes").cast("long").alias("n_echo_words"),
        "n_repeat_words",
    )


def build_ledger(documents: DataFrame) -> DataFrame:
    """Measure documents and set one bit of ``failures`` for every failed rule.

    Columns of ``documents`` that share a name with a measurement are replaced by it.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(documents.drop(*MEASURES, "failures")).withColumn("failures", failures.cast("long"))


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule rejects.

    Documents are first counted per combination of failure bits, of which there
    are few, so the counting combines before it is shuffled.
    """
    mask = policy_mask(policy)
    by_bits = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    bit = {rule: 1 << list(RULES).index(rule) for rule in POLICIES[policy]}
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).alias("bit")) for r, b in bit.items()]))
    return (
        by_bits.withColumn("r", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.expr("bits & r.bit != 0"), F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.expr("bits = r.bit"), F.col("n"))), F.lit(0)).alias("only_by_this_rule"),
        )
    )


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's measurements, whether it fails the base policy, and whether it is kept."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return build_ledger(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes()).alias("kept"),
        "failures",
    )
