"""Find secrets in texts, and let a random forest remove false positives.

A finding is a run of at least 16 key characters with a digit. The forest
judges it by its length, its character transitions, how much of it words of
the corpus cover, whether it is part of a path, and its neighbouring words.
It is trained on labelled findings. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize, read_table

KEY = "[A-Za-z0-9+/_-]"
#: Cuts a text before and after each run of 16 key characters or more and nowhere inside one; the pieces joined are the text.
EDGES = f"(?<!{KEY})(?={KEY}{{16}})|(?!{KEY})(?<={KEY}{{16}})"
#: Matches a text with a finding: a run of 16 key characters or more, one of them a digit.
FINDING = f"(?<!{KEY})(?={KEY}{{16}}){KEY}*[0-9]"
#: Words before a value that say it is a credential.
NAMES = "pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?|bearer|auth"
#: Formats of access keys that providers document.
FORMATS = "^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abpr]-"
#: Characters of context on each side, and the pieces that hold them: every second one is a run.
CONTEXT, AROUND = 40, 6
#: Labelled findings of each kind, secrets and others, that the forest is fitted on, about.
SAMPLE_FINDINGS = 10_000
#: Words of the dictionary.
WORDS = 500
MASK = "[secret]"
FEATURES = [
    "length", "digits", "upper", "vowels", "class_changes", "case_changes", "distinct", "covered", "in_path", "named", "assigned", "quoted",
    "words_around",
]


def _share(value: Column, unwanted: str) -> Column:
    return F.length(F.regexp_replace(value, unwanted, "")) / F.length(value)


def findings(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per finding: ``_key`` and ``_version`` (hash) of its text, ``piece`` (its place), ``value``, ``before`` and ``after``."""
    pieces = F.col("_pieces")
    cut = docs.where(F.col(text).rlike(FINDING)).select(F.col(key).alias("_key"), F.xxhash64(text).alias("_version"), F.split(text, EDGES).alias("_pieces"))
    is_finding = lambda p: p.rlike(f"^{KEY}{{16,}}$") & p.rlike("[0-9]")

    def described(p: Column, i: Column) -> Column:
        before = F.array_join(F.slice(pieces, F.greatest(i - AROUND, F.lit(0)) + 1, F.least(i, F.lit(AROUND))), "")
        after = F.array_join(F.slice(pieces, i + 2, F.lit(AROUND)), "")
        return F.when(is_finding(p), F.struct(
            i.alias("piece"), p.alias("value"), F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after")
        ))

    # The outer form keeps Spark from testing the array for rows first, which would cut the text again for each piece.
    found = cut.select("_key", "_version", F.explode_outer(F.transform(pieces, described)).alias("found"))
    return found.where("found is not null").select("_key", "_version", "found.*")


def with_labels(found: DataFrame) -> DataFrame:
    """Label findings by what surrounds them: ``secret`` is true for assigned credentials and documented key formats."""
    return found.withColumn("secret", F.col("before").rlike(f"(?i)({NAMES})[\"']?\\s*[=:]\\s*[\"']?$") | F.col("value").rlike(FORMATS))


def dictionary(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of three letters or more."""
    words = docs.select(F.explode(F.split(F.lower(text), "[^\\p{L}]+")).alias("word"))
    counts = words.where(F.length("word") >= 3).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(WORDS).collect()]


@dataclass
class SecretModel:
    """A fitted forest and its dictionary; without a forest, the labelling rules decide."""

    forest: RandomForestClassificationModel | None
    words: list[str]

    def describe(self, found: DataFrame) -> DataFrame:
        value, low = F.col("value"), F.lower("value")
        changes = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
        known = "|".join(sorted(self.words, key=len, reverse=True)) or "$^"
        number = lambda condition: condition.cast("double")
        return found.withColumns({
            "length": F.length(value).cast("double"), "digits": _share(value, "[^0-9]"), "upper": _share(value, "[^A-Z]"), "vowels": _share(low, "[^aeiou]"),
            "class_changes": changes("(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])"), "case_changes": changes("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value), "covered": 1 - _share(low, known),
            "in_path": number(value.contains("/") | F.col("before").rlike("[/.@]$|://\\S*$")), "named": number(F.col("before").rlike(f"(?i)\\b({NAMES})\\b")),
            "assigned": number(F.col("before").rlike("[=:]\\s*[\"']?$")), "quoted": number(F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")),
            "words_around": number(F.col("before").rlike("\\p{L}+[.,]?\\s$")) + number(F.col("after").rlike("^\\s\\p{L}+")),
        })

    def judge(self, found: DataFrame) -> DataFrame:
        """Add ``p_secret`` and ``is_secret`` to findings."""
        if self.forest is None:
            return with_labels(found).withColumn("p_secret", F.col("secret").cast("double")).withColumnRenamed("secret", "is_secret")
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(self.describe(found))
        scored = self.forest.transform(vectors).select(*found.columns, vector_to_array("probability")[1].alias("p_secret"))
        return scored.withColumn("is_secret", F.col("p_secret") >= 0.5)


def learn(labelled: DataFrame, words: list[str]) -> SecretModel:
    """Fit on findings with a boolean ``secret``.

    Secrets and others each bring about ``SAMPLE_FINDINGS``, drawn by the hash
    of their place, so that rare secrets count whatever the size of the corpus.
    """
    counts = {r.secret: r["count"] for r in labelled.groupBy("secret").count().collect()}
    model = SecretModel(None, words)
    if not counts.get(True) or not counts.get(False):
        return model
    draw = F.pmod(F.xxhash64("_key", "_version", "piece"), F.lit(1 << 40)) / float(1 << 40)
    share = F.when(F.col("secret"), SAMPLE_FINDINGS / counts[True]).otherwise(SAMPLE_FINDINGS / counts[False])
    sample = model.describe(labelled.where(draw < share)).withColumn("label", F.col("secret").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select("features", "label")
    model.forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(vectors)
    return model


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every finding in ``docs``, judged by a forest that learns from the labelling rules.

    Null texts and texts without a digit have none.
    """
    found = materialize(findings(docs, text, key), "findings")
    return learn(with_labels(found), dictionary(docs, text)).judge(found)


def redact(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; everything else stays as it is."""
    secret = scan(docs, text, key).where("is_secret").groupBy("_key", "_version").agg(F.collect_set("piece").alias("_secret"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_version"))
    masked = F.transform(F.split(text, EDGES), lambda p, i: F.when(F.array_contains("_secret", i), MASK).otherwise(p))
    clean = F.when(F.col("_secret").isNull(), F.col(text)).otherwise(F.array_join(masked, ""))
    joined = docs.join(secret, same, "left")
    return joined.select(*[clean.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark, folder: str) -> DataFrame:
    """Every possible secret in the documents, with the probability that it is one."""
    return scan(read_table(spark, folder, "documents").select("doc_id", "text")).withColumnRenamed("_key", "doc_id").drop("_version")
