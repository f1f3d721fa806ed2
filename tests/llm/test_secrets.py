"""The secret scan on documents with credentials of many kinds."""

from __future__ import annotations

import base64
import hashlib
import tempfile

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ordersight.llm import jobs


def test_many_kinds_of_credentials(spark):
    # Made-up credentials and checksums, in wordings that the training texts don't have.
    def made(n, kind):
        digest = hashlib.sha256(f"{kind} {n}".encode())
        return digest.hexdigest()[:40] if n % 2 else base64.b64encode(digest.digest()).decode().replace("+", "a").replace("/", "b")[:36]

    wordings = [
        '{{"user":"ann","checksum":"{h}","api_key":"{s}"}}', "we set password: {s} after commit {h} yesterday", 'DB_PASSWORD="{s}" # sha1 {h}',
        "curl https://api.example/v1?etag={h}&access_token={s}&x=1", "the client_secret is {s} and the digest {h}",
        "login with ghp_{s} at revision {h}",
    ]
    rows = [(n, wordings[n % 6].format(s=made(n, "s"), h=made(n, "h")), "web", "en") for n in range(120)]
    folder = tempfile.mkdtemp(prefix="secrets-")
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    found = jobs.document_secrets(spark, folder).toPandas()
    found["truth"] = False
    for n, text, *_ in rows:
        mine = found.doc_id == n
        assert mine.sum() == 2, text
        # The order of the two strings in the text tells which is which.
        order = found[mine].sort_values(["place", "part"]).index
        found.loc[order[0 if text.index(made(n, "s")) < text.index(made(n, "h")) else 1], "truth"] = True
    assert found[found.truth].secret.mean() > 0.9 and found[~found.truth].secret.mean() < 0.1


def test_short_passwords_after_their_names(spark):
    # Made-up passwords, and ordinary words in the same places.
    secret = ["tR4u8kPz", "Maple73!x", "q9#Lw2vB", "zX81mmQa", "Harbor2019!", "b7Kd-93fQ"]
    plain = ["required", "important", "missing", "string", "unknown", "Chicago"]
    forms = ["the password is {} for now", "password: {}", 'DB_PASSWORD="{}"', '{{"user":"ann","pwd":"{}"}}', "<password>{}</password>", "password={}"]
    values = [*secret, *plain]
    rows = [(n, forms[n % 6].format(values[n // 6]), "web", "en") for n in range(72)]
    folder = tempfile.mkdtemp(prefix="secrets-")
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    # A session that has observed a query must still be able to send the forest to its executors.
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    found = {(r.doc_id, r.candidate_sha256): r.secret for r in jobs.document_secrets(spark, folder).collect()}
    judged = [found[n, hashlib.sha256(values[n // 6].encode()).hexdigest()] for n in range(72)]
    assert sum(judged[:36]) >= 33 and sum(judged[36:]) <= 3
