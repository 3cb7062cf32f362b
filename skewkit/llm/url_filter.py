"""Allow or block web addresses by rule lists and, where no rule fits, by a trained model.

A rule names a host and the start of a path and holds for the host's subdomains too; the
longest fitting rule decides.  The addresses that rules decide are labelled examples: gradient-
boosted trees learn from them, by length, depth, digits, entropy, parameters and the record of
the host's suffix, how to judge the others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.shared import ascii_lower, checkpoint, read, uniform

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, else null."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, path = rule.partition("/")
        same = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        fits.append(F.when(same & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def entropy(text: str) -> Column:
    """Shannon entropy of the characters of column ``text``, in bits."""
    return F.expr(f"""
        CASE WHEN {text} = '' THEN 0D ELSE log2(length({text})) - aggregate(
            array_distinct(split({text}, '')), 0D,
            (total, c) -> total + CASE WHEN c = '' THEN 0D
                ELSE (length({text}) - length(replace({text}, c, ''))) * log2(length({text}) - length(replace({text}, c, ''))) END
        ) / length({text}) END""")


def lexical_features() -> dict[str, Column]:
    """What the model sees of an address, from the columns ``address``, ``host`` and ``path``."""
    address, host = F.col("address"), F.col("host")
    length = F.length(address)
    count = lambda text, pattern: F.size(F.split(text, pattern)) - 1
    return {
        "length": length,
        "host_length": F.length(host),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")),
        "labels": F.size(F.split(host, "[.]")),
        "hyphens": count(host, "-"),
        "digit_ratio": (length - F.length(F.translate(address, "0123456789", ""))) / F.greatest(length, F.lit(1)),
        "parameters": count(address, "[?&][^=&#]*="),
        "entropy": entropy("address"),
        "host_entropy": entropy("host"),
    }


def suffix_records(labelled: DataFrame, most: int = 1000) -> DataFrame:
    """Share of blocked addresses per host suffix, drawn towards one half where there are few.

    Only the ``most`` commonest suffixes have a record.
    """
    records = labelled.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("record"), F.count("*").alias("n"))
    return records.orderBy(F.desc("n"), "suffix").limit(most).drop("n")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, max_labelled: int = 20_000) -> DataFrame:
    """``page_id``, host, path, fitting rule and verdict for every row of ``pages``.

    The model learns from about ``max_labelled`` addresses that rules decide, chosen by a hash.
    If those are all of one kind, so is every other address; without any, the others are allowed.
    """
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    host, path = split_url(F.col("url"))
    parts = parts.select("page_id", ascii_lower(F.col("url")).alias("address"), host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)])
    judged = parts.withColumn("rule", fitting_rule(rules)).withColumn("verdict", verdicts[F.col("rule")])
    judged = judged.withColumn("suffix", F.substring_index("host", ".", -1))

    known = judged.where("rule IS NOT NULL")
    share = float(max_labelled) / max(1, known.count())
    examples = known.where(uniform("page_id", "address") < share).withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    examples = checkpoint(examples.select("suffix", "label", *[c.cast("double").alias(n) for n, c in lexical_features().items()]))
    kinds = [r["label"] for r in examples.select("label").distinct().collect()]
    result = ["page_id", "host", "path", "rule"]
    if len(kinds) < 2:
        return judged.select(*result, F.coalesce("verdict", F.lit(BLOCK if kinds == [1.0] else ALLOW)).alias("verdict"))

    records = checkpoint(suffix_records(examples))
    features = [*lexical_features(), "record"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")

    def with_record(rows: DataFrame) -> DataFrame:
        return assembler.transform(rows.join(F.broadcast(records), "suffix", "left").fillna(0.5, ["record"]))

    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=7).fit(with_record(examples).select("features", "label"))
    open_cases = judged.where("rule IS NULL").select(*result, "suffix", *[c.cast("double").alias(n) for n, c in lexical_features().items()])
    scored = trees.transform(with_record(open_cases))
    by_model = scored.select(*result, F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW).alias("verdict"))
    return known.select(*result, "verdict").unionByName(by_model)


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every web page."""
    return judge_urls(read(spark, folder, "pages"))
