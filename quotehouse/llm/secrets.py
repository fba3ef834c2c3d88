"""Scan for credentials in texts, with a random forest against false positives.

A pattern finds candidates: whatever is assigned to a credential word, passwords in URLs, and
long runs of letters, digits and a few signs with a digit or the prefix of a known kind of key.
Most of these are checksums, numbers, paths, names or code. A forest over the candidate's
length, character transitions and dictionary coverage, the path it stands in and the words
next to it tells which are secrets. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.tables import as_row, computed_once, with_results

MASK = "[REDACTED]"
#: Characters around a candidate that count as its neighbourhood.
NEAR_CHARS = 40

#: How keys of known kinds begin.
KEY_PREFIX = (r"(?:A(?:KI|SI)A[A-Z0-9]{16}|AIza|gh[pousr]_|github_pat_|glpat-|hf_|npm_|xox[abeprs]-"
              r"|[rs]k_(?:live|test)_)")
#: Words that name a credential, and words that name a harmless value.
CREDENTIAL_WORDS = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey",
                    "api-key", "access_key", "private_key", "auth", "bearer", "credential"]
HARMLESS_WORDS = ["commit", "sha1", "sha256", "md5", "checksum", "digest", "hash", "uuid", "guid",
                  "order", "invoice", "card", "phone", "tel", "isbn", "version", "build", "http"]
#: A name with a credential word in it, = or :, and perhaps an opening quote. The name is read from its first
#: sign, and only where = or : follows, so that no part of a text is read over and over.
_ASSIGNED = (r"(?<![\w+/\-])(?=[\w+/\-]++[\"'\]]*+[ \t]*+[=:])(?>[\w+/\-]*?(?i:" + "|".join(CREDENTIAL_WORDS)
             + r")s?(?:[_\-][\w+/\-]*+)?(?=[\"'\] \t=:]))[\"'\]]*+[ \t]*+[=:]{1,2}+[=>]?+[ \t]*+[\"']?+")
#: A URL up to the colon behind the user's name.
_USER = r"://[^\s/:@]*+:"
#: A value in quotes, or up to white space, a tag or the next parameter of a URL, without closing punctuation.
_VALUE = (r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"'<&]+(?=&\w++=|</?[a-z])"
          r"|[^\s\"']*[^\s\"',;.)\]}])")
CANDIDATE = "|".join([
    _USER + r"[^\s/\"'<>]+(?=@)", _ASSIGNED + _VALUE,
    r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9]|" + KEY_PREFIX + r")[A-Za-z0-9+/_\-]{12,}={0,2}"])
#: What stands before the value in a match of CANDIDATE.
_HEAD = "^(?:" + _USER + "|" + _ASSIGNED + r")(?!\z)"
#: Common parts of names and placeholders in texts and code.
DICTIONARY = ["account", "address", "admin", "app", "build", "change", "class", "client", "code",
              "config", "data", "date", "default", "demo", "dummy", "example", "file", "get",
              "group", "handler", "home", "image", "index", "info", "item", "key", "lib", "list",
              "local", "log", "mail", "main", "manager", "model", "module", "name", "node", "number",
              "page", "password", "path", "place", "python", "release", "report", "request",
              "sample", "secret", "server", "service", "session", "set", "share", "source", "state",
              "system", "table", "test", "text", "time", "token", "type", "update", "user", "util",
              "value", "version", "view", "web", "your"]
FEATURES = ["length", "transitions", "digit_share", "variety", "coverage", "in_path",
            "credential_near", "harmless_near", "assigned", "signs", "known_prefix", "in_url",
            "tight", "code"]


def _any(words: list[str]) -> str:
    return "(?i)(" + "|".join(words) + ")"


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the forest's features to findings with ``value``, ``before`` and ``after``."""
    value, n = F.col("value"), F.char_length("value").cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / n

    uncovered = F.char_length(F.regexp_replace(value, _any(DICTIONARY), ""))
    in_url = F.col("before").rlike(r"://[^\s/@]*:$") & F.col("after").startswith("@")
    return findings.withColumns({
        "length": n,
        "transitions": share(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_share": share("[0-9]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / n,
        "coverage": 1 - uncovered / n,
        "in_path": (~in_url & (F.col("before").rlike(r"[/\\.@]$") | F.col("after").rlike(r"^[@/\\]|^\.\w")
                    | value.rlike("^/|/.*/"))).cast("double"),
        "credential_near": F.col("before").rlike(_any(CREDENTIAL_WORDS)).cast("double"),
        "harmless_near": F.col("before").rlike(_any(HARMLESS_WORDS)).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "signs": share(r"[^A-Za-z0-9+/_\-=\s]"),
        "known_prefix": value.rlike("^" + KEY_PREFIX).cast("double"),
        "in_url": in_url.cast("double"),
        "tight": F.col("before").rlike(r"[=\"']$").cast("double"),
        # A call, an attribute, a variable to be filled in, a masked value, or a sentence.
        "code": value.rlike(r"^[A-Za-z_][\w.]*[(\[]|^[A-Za-z_]\w*(\.[A-Za-z_]\w*)+$|^\$\{|^\$[A-Z_]+$|^[<{%\[]"
                            r"|^([*x.\-])\1*$|^\S+ \S+ ").cast("double")})


def made_up_findings(spark: SparkSession, rows: int = 8000) -> DataFrame:
    """At least ``rows`` labelled findings to train on where a team has none: ``before``, ``value``, ``after``, ``secret``.

    All values are made up from digests of numbers, each in every form; no credential is real. They are
    put into the forms in which secrets and look-alikes usually stand.
    """
    digests = spark.range(0, rows // 40 + 1, 1, 2).withColumn("hexed", F.sha2(F.col("id").cast("string"), 256))
    digests = digests.withColumns({
        "base64": F.regexp_replace(F.base64(F.unhex("hexed")), "=", ""),
        "decimal": F.translate("hexed", "abcdef", "123456"),
        "word": F.element_at(F.array(*map(F.lit, DICTIONARY)),
                             (F.pmod(F.xxhash64("id"), F.lit(len(DICTIONARY))) + 1).cast("int"))})
    digests = digests.withColumns({
        "upper": F.upper(F.regexp_replace("base64", "[^A-Za-z2-7]", "")),
        "letters": F.regexp_replace("base64", "[^A-Za-z]", ""),
        "plain": F.reverse("word"),  # a word that the dictionary lacks
        "number": F.substring("decimal", 1, 3)})
    hexed, base64, decimal, word, upper, letters, plain, number = map(
        F.col, ["hexed", "base64", "decimal", "word", "upper", "letters", "plain", "number"])

    def signed(n: int) -> Column:
        sign = F.substring(F.lit("!$&@#%^*!?"), F.substring(decimal, 9, 1).cast("int") + 1, 1)
        return F.concat(F.substring(letters, 1, n), sign, F.substring(base64, 9, n), F.substring(decimal, 5, 1))

    secrets = [("password=", F.substring(hexed, 1, 18)), ('token = "', F.substring(hexed, 1, 40)),
               ("", F.concat(F.lit("AKIA"), F.substring(upper, 1, 16))),
               ("secret_access_key: ", F.substring(base64, 1, 40)),
               ("api_key = '", F.substring(base64, 1, 32)),
               ("Authorization: Bearer ", base64),
               ("", F.concat(F.lit("ghp_"), F.substring(base64, 1, 36))),
               ("", F.concat(F.lit("AKIA"), F.substring(F.translate(upper, "234567", "QXWZKV"), 1, 16))),
               ("", F.concat(F.lit("ghp_"), F.substring(letters, 1, 36))),
               ("password=", signed(3)), ("password: ", signed(4)), ('"password": "', signed(6)),
               ("pwd = '", signed(2)), ("passwd: ", F.substring(base64, 1, 8)),
               ("password=", F.concat(plain, F.substring(decimal, 1, 2))),
               ("password: ", F.concat(F.initcap(plain), F.substring(decimal, 1, 4), F.lit("!"))),
               ('password="', plain), ("secret = '", F.substring(letters, 1, 24)),
               ("token: ", F.substring(letters, 1, 20)),
               ("postgres://admin:", signed(4)), ("https://user:", F.substring(base64, 1, 10)),
               ("mysql://root:", plain)]
    others = [("commit ", F.substring(hexed, 1, 40)), ("sha256: ", hexed),
              ("md5=", F.substring(hexed, 1, 32)), ("", F.substring(decimal, 1, 16)),
              ("order number ", F.substring(decimal, 1, 14)),
              ("uuid ", F.regexp_replace(F.substring(hexed, 1, 32),
                                         "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")),
              ("", F.concat(F.lit("/usr/lib/"), word, F.lit("/"), word, number)),
              ("", F.concat(F.lit("/opt/"), plain, F.lit("/"), word, number, F.lit("/"), plain)),
              ("", F.concat_ws("/", F.lit("/home"), plain, F.concat(plain, F.substring(decimal, 4, 1)),
                               F.concat(word, F.substring(decimal, 5, 2)), F.lit("x"))),
              ("", F.concat(F.lit("get_"), word, F.lit("_"), word, F.lit("_"), number)),
              ("password=", F.concat(F.lit("your_password_"), number)),
              ('token = "', F.concat(F.lit("example-token-"), number)),
              ("", F.concat_ws("-", F.lit("2024-05"), F.substring(decimal, 1, 2),
                               F.substring(decimal, 3, 6))),
              ("password: ", plain), ("secret: ", F.initcap(plain)), ("token: ", word),
              ("password=", word), ('"token": "', F.concat(F.lit("your "), word, F.lit(" "), plain)),
              ("token = ", F.concat(F.lit("get_"), word, F.lit("("), plain)),
              ("password=", F.concat(F.lit("self."), plain)), ("secret = ", F.concat(plain, F.lit("['"), word)),
              ("password=", F.concat(F.lit("${"), F.upper(plain))), ("password: ", F.lit("********")),
              ("tokens: ", F.substring(decimal, 1, 4)), ("auth = ", F.lit("None")), ("auth: ", F.lit("true"))]
    kinds = F.array(*[F.struct(F.lit(before).alias("before"), value.alias("value"),
                               F.lit("@host/path" if "://" in before else " was there").alias("after"),
                               F.lit(secret).alias("secret"))
                      for group, secret in ((secrets, 1.0), (others, 0.0))
                      for before, value in group])
    prose = F.concat_ws(" ", F.lit("and"), plain, F.lit("the "))
    return (digests.select(F.explode(kinds).alias("kind"), prose.alias("prose"))
            .select(F.concat("prose", "kind.before").alias("before"), "kind.value", "kind.after", "kind.secret"))


def fit_forest(findings: DataFrame, trees: int = 24, depth: int = 8) -> RandomForestClassificationModel:
    """Train the forest on labelled findings, ``secret`` being 1 or 0. Incomplete rows are left out."""
    labelled = with_features(findings.select("before", "value", "after", "secret").dropna())
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    return RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth,
                                  seed=7).fit(vectors.select("features", "secret"))


def _running_sums(numbers: Column) -> Column:
    """The sum of all elements up to each one, by adding the array to itself shifted by 1, 2, 4 and so on."""
    def add(sums: Column, power: Column) -> Column:
        shift = F.pow(F.lit(2), power).cast("int")
        shifted = F.slice(F.concat(F.array_repeat(F.lit(0).cast("long"), shift), sums), F.lit(1), F.size(sums))
        return F.when(shift >= F.size(sums), sums).otherwise(F.zip_with(sums, shifted, lambda a, b: a + b))

    return F.aggregate(F.sequence(F.lit(0), F.lit(30)), numbers, add)


def _places(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``value``, ``before`` and ``after`` for every place of a candidate in ``body``.

    ``before`` holds the whole name that the value is assigned to, also where that is longer than the
    usual neighbourhood. The time for a text grows with its length, not with the square of it.
    """
    cut = (docs.where(F.col("body").rlike(CANDIDATE))
           .select("doc_id", F.split("body", CANDIDATE).alias("gaps"),
                   F.regexp_extract_all("body", F.lit(CANDIDATE), F.lit(0)).alias("found")))
    both = cut.select(
        "doc_id", "gaps", "found",
        F.expr("slice(gaps, 2, size(gaps))").alias("next_gaps"),
        F.expr("slice(found, 2, size(found))").alias("next_found"),
        _running_sums(F.expr("zip_with(gaps, found, (g, f) -> "
                             "cast(char_length(g) + coalesce(char_length(f), 0) AS long))")).alias("ends"))
    tails = F.expr(f"zip_with(gaps, found, (g, f) -> right(concat(g, coalesce(f, '')), {NEAR_CHARS}))")

    def places(tails: Column) -> Column:
        def place(x: Column, i: Column) -> Column:
            # A match has a character or more, so this many before it fill the neighbourhood.
            earlier = F.slice(tails, F.greatest(i - NEAR_CHARS + 1, F.lit(1)), F.least(i, F.lit(NEAR_CHARS)))
            return F.struct(
                x["ends"].alias("end"), x["found"].alias("found"),
                F.when(F.char_length(x["gaps"]) >= NEAR_CHARS, F.right(x["gaps"], F.lit(NEAR_CHARS)))
                .otherwise(F.concat(F.array_join(earlier, ""), x["gaps"])).alias("context"),
                F.left(F.concat(F.coalesce(x["next_gaps"], F.lit("")), F.coalesce(x["next_found"], F.lit(""))),
                       F.lit(NEAR_CHARS)).alias("after"))
        return F.transform(F.arrays_zip("gaps", "found", "next_gaps", "next_found", "ends"), place)

    head = F.regexp_extract("found", _HEAD, 0)
    # What follows the last candidate is a gap without a value.
    return (both.select("doc_id", F.explode(computed_once(tails, places)).alias("place"))
            .select("doc_id", "place.*").where("found IS NOT NULL")
            .select("doc_id", (F.col("end") - F.char_length("found") + F.char_length(head)).alias("start"),
                    F.regexp_replace("found", _HEAD, "").alias("value"),
                    F.right(F.concat("context", head), F.greatest(F.lit(NEAR_CHARS), F.char_length(head)))
                    .alias("before"), "after"))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, text: str = "text",
                 doc_id: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """One row per document and distinct candidate in it.

    Columns: ``doc_id``, ``start`` (characters before its first place), ``value``, ``n_places``,
    ``score`` (share of the forest for a secret, the highest of all its places) and ``is_secret``.
    Null and empty texts have no candidates; repeated rows give their findings once.
    """
    places = _places(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("body"))).distinct()
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(places))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return (forest.transform(vectors).groupBy("doc_id", "value")
            .agg(F.min("start").alias("start"), F.count("*").alias("n_places"), F.max(score).alias("score"))
            .select("doc_id", "start", "value", "n_places", "score",
                    (F.col("score") >= threshold).alias("is_secret")))


def redact_secrets(docs: DataFrame, forest: RandomForestClassificationModel, text: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """The documents with every secret replaced by ``[REDACTED]`` and nothing else changed.

    Secrets of under 12 characters are not replaced inside longer words, and those of letters
    alone only behind = : or a quote, as they may be ordinary words elsewhere. Adds no column
    and keeps every row; a null text stays null.
    """
    rows = as_row(docs, body=docs[text], doc_key=F.xxhash64(docs[text]))
    secrets = (find_secrets(rows.select("body", "doc_key"), forest, "body", "doc_key", threshold)
               .where("is_secret").groupBy("doc_id").agg(F.collect_set("value").alias("secrets"))
               .withColumnRenamed("doc_id", "doc_key"))
    # Longer ones first: a secret may be part of another.
    ordered = F.array_sort("secrets", lambda a, b: F.char_length(b) - F.char_length(a))

    def without(left: Column, secret: Column) -> Column:
        quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
        before = F.when(secret.rlike("^[A-Za-z]+$"), r"(?<=[=:>\"'][ \t]{0,3})").otherwise("(?<![A-Za-z0-9])")
        return F.when(F.char_length(secret) >= 12, F.replace(left, secret, F.lit(MASK))).otherwise(
            F.regexp_replace(left, F.concat(before, quoted), F.lit(MASK)))

    redacted = F.when(F.col("secrets").isNull(), F.col("body")).otherwise(
        F.aggregate(ordered, F.col("body"), without))
    return with_results(rows.join(secrets, "doc_key", "left"), docs.columns, {text: redacted})
