"""Allow or block URLs by rules, and by a classifier where no rule fits."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm.url_examples import ALLOWED, ALLOWED_WORDS, BLOCKED, BLOCKED_WORDS, NEUTRAL_PATHS, word_hosts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKETS = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without '://'."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule 'host/path' that fits the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def features() -> list:
    """Stages that hash the character trigrams of columns ``host`` and ``path`` apart."""
    stages = []
    for part in ("host", "path"):
        stages.append(NGram(n=3, inputCol=f"{part}_letters", outputCol=f"{part}_grams"))
        stages.append(HashingTF(numFeatures=BUCKETS, inputCol=f"{part}_grams", outputCol=f"{part}_counts", binary=True))
    return [*stages, VectorAssembler(inputCols=["host_counts", "path_counts"], outputCol="features")]


def with_letters(urls: DataFrame) -> DataFrame:
    for part in ("host", "path"):
        urls = urls.withColumn(f"{part}_letters", F.split(F.concat(F.lit("^"), part, F.lit("$")), ""))
    return urls


def train(labelled: DataFrame, strength: float = 0.01) -> PipelineModel:
    """Fit a logistic regression on a small table of ``url`` and ``blocked`` (0 or 1).

    Rows with a null label are not used; a null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    rows = with_letters(labelled.dropna(subset=["blocked"]).select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double")))
    model = LogisticRegression(labelCol="blocked", regParam=strength, maxIter=50)
    return Pipeline(stages=[*features(), model]).fit(rows.coalesce(1))


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with the library: invented URLs of ordinary and of unwanted sites.

    Every site also comes with the same neutral paths, so that these tell nothing.
    """
    labelled = [(u, 0) for u in [*ALLOWED, *word_hosts(ALLOWED_WORDS)]] + [(u, 1) for u in [*BLOCKED, *word_hosts(BLOCKED_WORDS)]]
    rows = [(f"https://{u}", label) for u, label in labelled]
    rows += [(f"https://{u.split('/')[0]}{path}", label) for u, label in labelled for path in NEUTRAL_PATHS]
    return spark.createDataFrame(rows, "url string, blocked int")


def judge_urls(
    pages: DataFrame, rules: dict[str, str], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Allow or block every URL.

    ``rules`` maps 'host/path' to 'allow' or 'block'; a rule holds for the host and its
    subdomains where the path starts with the rule's, and the longest wins. Where none fits,
    a classifier trained on ``labelled`` decides (blocked at a probability of one half).

    Returns the id column, ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and
    ``block_probability``. A null or malformed URL has an empty host and path, which no
    rule fits. Repeated rows give repeated rows; other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    urls = with_letters(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")))
    scored = train(labelled).transform(urls).withColumn("block_probability", vector_to_array("probability")[1])
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    by_model = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    scored = scored.withColumn("rule", rule)
    by_rule = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]) if rules else F.lit(None)
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "block_probability")
