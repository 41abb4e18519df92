"""Find strings that look like credentials and tell real ones from false alarms."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import LOWER, UPPER, written

#: The password of a URL, or 16 or more key characters with a digit among them, also in runs joined by
#: dots as in web tokens. File names and addresses can look the same; the forest tells them apart.
CANDIDATE = (r"(?<=:)(?<=://[^\s:/@]{0,256}:)[^\s/@]++(?=@)"
             r"|(?<![\w+/=.-])(?=[A-Za-z_+/=.-]*+[0-9])(?=(?:\.?[\w+/=-]){16}+)[\w+/=-]++(?:\.[\w+/=-]++)*+")

#: Words that placeholders and identifiers are made of, where keys are random.
DICTIONARY = ("access", "admin", "build", "changeme", "client", "config", "data", "default", "demo", "dummy", "example",
              "file", "image", "index", "insert", "item", "key", "local", "main", "model", "name", "number", "order",
              "page", "password", "placeholder", "private", "public", "release", "sample", "secret", "server", "service",
              "session", "test", "token", "user", "value", "version", "your")
#: Words before a credential, and before strings that only look like one.
CREDENTIAL_WORDS = r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth"
REFERENCE_WORDS = r"sha\d*|md5|hash|digest|commit|checksum|uuid|revision|card|account|phone|order|invoice|isbn"
TEST_PATH = r"test|example|sample|mock|fixture|docs?\b"

FEATURES = ("length", "digits", "letters", "switches", "variety", "dictionary", "test_path",
            "credential_before", "assigned", "reference_before", "credential_after")


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate string: ``doc_id``, ``path``, ``finding``, its neighbours and features.

    ``before`` and ``after`` hold up to 40 characters of text on either side, in lower
    case. Every occurrence gives a row, in repeated documents too. Null or empty texts give
    none; a null path is empty.
    """
    found = (docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                         F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("findings"),
                         F.split("text", CANDIDATE, -1).alias("gaps"))
             .where(F.size("findings") > 0)
             .select("doc_id", "path", F.explode(F.transform("findings", lambda f, i: F.struct(
                 f.alias("finding"), F.lower(F.right(F.get("gaps", i), F.lit(40))).alias("before"),
                 F.lower(F.left(F.get("gaps", i + 1), F.lit(40))).alias("after")))).alias("f"))
             .select("doc_id", "path", "f.*"))
    plain = F.translate("finding", UPPER, LOWER)
    size = F.length("finding")
    share = lambda pattern, text="finding": F.regexp_count(text, F.lit(pattern)) / size
    flag = lambda text, pattern: F.coalesce(F.col(text).rlike(pattern), F.lit(False)).cast("double")
    return found.withColumns({
        "length": size.cast("double"), "digits": share("[0-9]"), "letters": share("[A-Za-z]"),
        "switches": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "variety": F.size(F.array_distinct(F.split("finding", ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(plain, "|".join(DICTIONARY), "")) / size,
        "test_path": flag("path", f"(?i){TEST_PATH}"),
        "credential_before": flag("before", rf"({CREDENTIAL_WORDS})\W*$"), "assigned": flag("before", r"[:=]\s*[\"']?$"),
        "reference_before": flag("before", rf"\b({REFERENCE_WORDS})\W*$"), "credential_after": flag("after", CREDENTIAL_WORDS)})


def judge_findings(candidates: DataFrame, labelled: DataFrame, trees: int = 40, depth: int = 8,
                   sample: int = 20_000) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to ``candidates``, learnt from ``labelled`` ones.

    ``labelled`` has the features of ``find_candidates`` and ``label``, 1 for a secret and 0
    for a false alarm. A random forest is fitted on at most ``sample`` of its rows, chosen
    by hash; rows without a label are ignored. If all labels agree, or there are none, that
    label, or 0.5, is the probability of every candidate. No candidate is dropped.
    """
    known = labelled.where(F.col("label").isin(0, 1)).select(*FEATURES, F.col("label").cast("double").alias("label"),
                                                             F.xxhash64("finding", "before").alias("_order"))
    known = written(known.orderBy("_order").limit(sample).drop("_order"), "labelled_findings")
    low, high = known.agg(F.min("label"), F.max("label")).first()
    if low == high:
        judged = candidates.withColumn("probability", F.lit(0.5 if low is None else low))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
        forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth,
                                        seed=7, probabilityCol="_chances", rawPredictionCol="_raw", predictionCol="_class")
        model = forest.fit(vectors.transform(known))
        judged = (model.transform(vectors.transform(candidates))
                  .withColumn("probability", vector_to_array("_chances")[1]).drop("_features", "_chances", "_raw", "_class"))
    return judged.withColumn("is_secret", _likely(F.col("probability")))


def _likely(probability: Column) -> Column:
    return probability >= 0.5
