"""URL filter: explicit host rules, and gradient-boosted trees for what no rule covers.

The trees see lexical features only: lengths, depth, digit share, entropy,
number of parameters, and how often labelled URLs with the same host ending
or first folder were blocked. They learn from URLs with known verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import read_table

#: Host and path start of each rule, and its verdict.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Labelled URLs that the trees are fitted on, about.
SAMPLE_URLS = 20_000
#: Prior observations that pull the blocked share of a rare ending or folder to the mean.
PRIOR = 20.0
FEATURES = ["length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "ending_blocked", "folder_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with ``A-Z`` in lower case, and path; both empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.substring(rest, F.length(host) + 1, F.length(rest))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host, or a domain above it, and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``_url``, ``host`` and ``path``, and the keys of the blocked shares."""
    size = F.greatest(F.length("_url"), F.lit(1)).cast("double")
    gap = F.length("_url") - F.length(F.regexp_replace("_url", "[0-9]", ""))
    share = lambda c: (F.length("_url") - F.length(F.replace("_url", c))) / size
    entropy = F.aggregate(F.array_distinct(F.split("_url", "")), F.lit(0.0), lambda sum_, c: sum_ - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    count = lambda text, mark: F.size(F.split(text, mark)).cast("double") - 1
    return urls.withColumns({
        "length": size, "host_length": F.length("host").cast("double"), "depth": count("path", "/"), "labels": count("host", "[.]"),
        "digits": gap / size, "entropy": entropy, "parameters": count("_url", "="), "hyphens": count("_url", "-"),
        "ending": F.substring_index("host", ".", -1), "folder": F.substring_index(F.substring("path", 2, 200), "/", 1),
    })


@dataclass
class UrlModel:
    """Fitted trees with the blocked shares they use; without trees, every URL gets ``blocked``."""

    trees: GBTClassificationModel | None
    endings: DataFrame | None
    folders: DataFrame | None
    blocked: float

    def assemble(self, described: DataFrame) -> DataFrame:
        """Add the blocked shares and the feature vector. The share tables hold at most one row per sampled URL."""
        joined = described.join(F.broadcast(self.endings), "ending", "left").join(F.broadcast(self.folders), "folder", "left")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined.fillna(self.blocked, ["ending_blocked", "folder_blocked"]))

    def predict(self, urls: DataFrame) -> DataFrame:
        """Add ``p_blocked`` to rows with ``_url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("p_blocked", F.lit(self.blocked))
        scored = self.trees.transform(self.assemble(features(urls)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("p_blocked"))


def learn(labelled: DataFrame) -> UrlModel:
    """Fit on rows with ``_url``, ``host``, ``path`` and ``verdict``; about ``SAMPLE_URLS`` of them, by the hash of the URL."""
    n, blocked = labelled.agg(F.count("*"), F.avg((F.col("verdict") == "block").cast("double"))).first()
    if not n or blocked in (0.0, 1.0):
        return UrlModel(None, None, None, blocked or 0.0)
    draw = F.pmod(F.xxhash64("_url", F.lit("urls")), F.lit(1 << 40)) / float(1 << 40)
    sample = features(labelled.where(draw < SAMPLE_URLS / n)).withColumn("label", (F.col("verdict") == "block").cast("double")).persist()
    shares = [
        sample.groupBy(key).agg(((F.sum("label") + PRIOR * blocked) / (F.count("*") + PRIOR)).alias(f"{key}_blocked"))
        for key in ("ending", "folder")
    ]
    tables = [labelled.sparkSession.createDataFrame(s.collect(), s.schema) for s in shares]
    model = UrlModel(None, *tables, blocked)
    if sample.select("label").distinct().count() == 2:
        model.trees = GBTClassifier(maxIter=20, maxDepth=4, seed=7).fit(model.assemble(sample).select("features", "label"))
    sample.unpersist()
    return model


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` without ``url``, with ``host``, ``path``, the matching ``rule``, ``verdict`` and ``p_blocked``.

    Rules decide where they fit. The trees, fitted on what the rules decided,
    judge the rest; they block from a probability of one half. If the rules
    fit no URL, or all with one verdict, the rest gets the only verdict known,
    or ``allow``. Columns that bear one of the new names are replaced.
    """
    new = ["host", "path", "rule", "verdict", "p_blocked"]
    kept = [c for c in pages.columns if c != url and c not in new]
    packed = pages.select(F.struct(*kept).alias("_row"), F.coalesce(url, F.lit("")).alias("_url"))
    host, path = url_parts(F.col("_url"))
    parts = packed.withColumns({"host": host, "path": path}).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    known = parts.withColumn("verdict", verdict)
    judged = learn(known.where("verdict is not null").drop("_row")).predict(known)
    decided = F.coalesce("verdict", F.when(F.col("p_blocked") >= 0.5, "block").otherwise("allow"))
    return judged.withColumn("verdict", decided).select("_row.*", *new)


def page_verdicts(spark, folder: str) -> DataFrame:
    """Whether to keep or block every page, by its URL."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url"), RULES)
