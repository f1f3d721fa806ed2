"""Labelled findings for the secret scan to learn from.

All credentials and texts are made up, from hashes of row numbers, so their truth is known by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import secrets
from ordersight.session import stored

#: Names that credentials are given under, and names of strings that look alike and are harmless.
SECRET_NAMES = (
    "token api_key apikey api-key password user_password admin_password root_password passwd pwd secret auth_token access_token refresh_token client_secret secret_key "
    "aws_secret_access_key private_key db_password credential bearer authorization signing_key account_key session_token"
).split()
HARMLESS_NAMES = (
    "commit sha1 sha256 md5 checksum etag digest integrity revision uuid request_id trace_id build version file path image object "
    "hash blob parent tree cache_id order_id document ref sum id"
).split()
#: Ways to write a name (N) and its value (V); O is another, harmless string.
FORMS = (
    'N = "V"', "N: V", "N=V", "N V", "'N' => 'V',", "export N='V'", "<N>V</N>", '{"id":7,"N":"V","n":1}', '{"checksum":"O","N":"V"}',
    '{"N":"V","etag":"O"}', "https://site.example/get?id=O&N=V&page=2", "Server=db;Id=O;N=V;Timeout=30", 'var a="O",b=1;N="V";run(a)',
)


def pick(values: Sequence[str], salt: str) -> Column:
    """One of ``values``, by a hash of the row's id."""
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))


def random_strings(salt: str) -> list[Column]:
    """Strings in the usual formats of both keys and checksums."""
    digest = F.sha2(F.concat_ws("-", "id", F.lit(salt)).cast("binary"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "x")
    return [F.left(digest, F.lit(32)), F.left(digest, F.lit(40)), digest, F.left(mixed, F.lit(20)), F.left(mixed, F.lit(32)), mixed,
            F.regexp_replace(F.left(digest, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")]


def one_of(values: list[Column], salt: str) -> Column:
    return F.element_at(F.array(*values), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))


def made_findings(spark: SparkSession, dictionary: list[str], count: int = 18_000) -> DataFrame:
    """Labelled findings in ``count`` made-up texts, half of which hold a secret."""
    filler = [w for w in dictionary if len(w) < 16] or ["word"]
    words = [pick(filler, f"word {n}") for n in range(6)]
    mixed = random_strings("key")[5]
    issued = [F.concat(F.lit(start), F.left(mixed, F.lit(size))) for start, size in (
        ("ghp_", 36), ("sk_live_", 24), ("xoxb-", 40), ("AIza", 35), ("glpat-", 20), ("eyJ", 40))]
    issued.append(F.concat(F.lit("AKIA"), F.upper(F.left(mixed, F.lit(16)))))
    plain = [F.concat_ws(sign, *words[:4], F.lit("page")) for sign in ("_", "-", "/")] + [F.repeat(F.lit("-"), 30), F.lpad("id", 18, "2024")]
    # Passwords are short and mixed; what else follows their names is a word, known or not, or stands for no value.
    size = F.pmod(F.xxhash64("id", F.lit("size")), F.lit(8)).cast("int")
    passwords = [F.left(mixed, size + 8), F.left(mixed, size + 8), F.concat(F.initcap(words[0]), F.left(F.lpad("id", 5, "2024"), size % 3 + 2), pick("!#@?", "sign")),
                 F.concat(F.left(mixed, F.lit(5)), pick("!#@%", "sign"), F.left(random_strings("end")[5], size % 4 + 3))]
    letters = F.translate(F.left(random_strings("letters")[2], size + 4), "0123456789abcdef", "aeioulnrstmpdkgy")
    others = [words[0], letters, letters, F.initcap(letters), pick(("null", "none", "true", "false", "string", "required", "optional", "****", "<hidden>", "{value}"), "none")]
    kind = F.col("id") % 12  # even: secret
    secret = kind % 2 == 0
    # Keys with a service's prefix are secret under any name; words and rules are harmless under any.
    name = F.when(kind <= 1, pick(SECRET_NAMES + HARMLESS_NAMES, "name")).when(secret | (kind >= 9), pick(SECRET_NAMES, "name")).otherwise(
        pick(HARMLESS_NAMES, "name"))
    value = (
        F.when(kind == 0, one_of(issued, "value")).when(kind == 1, one_of(plain, "value"))
        .when(kind.isin(8, 10), one_of(passwords, "value")).when(kind.isin(9, 11), one_of(others, "value"))
        .otherwise(one_of(random_strings("key"), "value"))
    )
    made = spark.range(0, count, 1, 8).select(
        F.concat(F.lit("made/"), "id").alias("path"), secret.alias("holds"), value.alias("value"),
        F.when(F.col("id") % 3 == 0, F.upper(name)).otherwise(name).alias("name"),
        one_of(random_strings("other"), "other").alias("other"), pick(FORMS, "form").alias("form"),
        F.concat_ws(" ", *words[:4]).alias("head"), F.concat_ws(" ", *words[4:]).alias("tail"),
    )
    # A control character holds the place of the name, so that no mark is looked for in it.
    text = F.regexp_replace("form", r"\bN\b", "\u0001")
    for mark, column in ((r"\bO\b", "other"), (r"\bV\b", "value"), ("\u0001", "name")):
        text = F.regexp_replace(text, F.lit(mark), F.col(column))
    made = stored(made.select("path", "holds", "value", F.concat_ws(" ", "head", text, "tail").alias("text")), "secrets-made")
    truth = made.select("path", "holds", "value")
    return secrets.find_candidates(made.select("path", "text")).join(truth, "path").select(
        "path", "place", "part", "candidate", "context", (F.col("holds") & F.col("candidate").contains(F.col("value"))).alias("secret")
    )
