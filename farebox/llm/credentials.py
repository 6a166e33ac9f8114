"""Secrets in texts, and weak candidates that are only telling together.

Assignments to secret-like names, access key ids and long hexadecimal strings
are reported wherever they occur. User names, service addresses and unnamed key
material are common in harmless text; each of them is reported only if parts
that complete it to a usable credential lie within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.spans import find_spans, labelled, listed, near, without_overlaps

# A name that announces a secret, and the value it is given.
ASSIGN = r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
# Weak parts: a user name, a service address, 40 characters of key material.
ACCOUNT = r"""(?<![A-Za-z])(?:(?i)user(?:name)?|login|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+"""
ENDPOINT = r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]{1,15}+://[^\s"'<>]++"""
MATERIAL = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"


def find_credentials(documents: DataFrame, scope: int = 300) -> DataFrame:
    """Secrets of every text: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists all findings as kind:start:end in order of start and kind;
    ``base_sha256`` is the hash of that list without the linked weak parts
    (account, endpoint, material). An account is reported beside a secret, an
    endpoint beside an account or access key id with a secret, key material
    beside an account, access key id or endpoint. Null texts count as empty and
    every row gives one row.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.filter(find_spans(text, ASSIGN), lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 1)) >= 6)
    rows = documents.select(
        F.col("doc_id").cast("long"), named.alias("assign"), find_spans(text, ACCESS, "AKIA").alias("access"), find_spans(text, HEX).alias("hex"),
        find_spans(text, ACCOUNT).alias("account"), find_spans(text, ENDPOINT, "://").alias("endpoint"), find_spans(text, MATERIAL).alias("material"),
    )
    secrets = F.concat("assign", "hex")
    rows = rows.withColumn("material", without_overlaps(F.col("material"), F.concat(secrets, F.col("access"))))
    secrets, holders = F.concat(secrets, "material"), F.concat("account", "access")
    rows = rows.select(
        "doc_id", "assign", "access", "hex",
        near(F.col("account"), secrets, scope).alias("account"),
        near(near(F.col("endpoint"), secrets, scope), holders, scope).alias("endpoint"),
        near(F.col("material"), F.concat(holders, "endpoint"), scope).alias("material"),
    )
    kinds = ["assign", "access", "hex", "account", "endpoint", "material"]
    every = [labelled(F.col(kind), kind, order) for order, kind in enumerate(kinds)]
    base, spans = listed(F.array_sort(F.concat(*every[:3]))), listed(F.array_sort(F.concat(*every)))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds[:3]]
    return rows.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))
