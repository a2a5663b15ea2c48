"""Secret scanning over a ledger of content-addressed text versions, in DataFrame functions only.

A text version is scanned once per version of a rule, however many paths or revisions hold it; the ledger keeps
what was scanned and found. Later runs scan only pairs of text and rule version that it lacks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.spans import let, matches
from cinelytics.llm.words import hidden


class Rule(NamedTuple):
    """``group`` of a match must have ``least`` characters. Texts that lack ``gate``, a pattern, are not searched."""

    kind: str
    version: int
    gate: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its BEGIN line through its END line, unless words of prose or another BEGIN or END line come first.
#: Then it goes on through header lines and runs of 20 or more Base64 characters, and then one shorter line and a
#: checksum. Line ends may be written as \\n. Possessive repeats keep the search linear and off the stack.
_GLUE = r"(?:\\++[nrt]|[\s\"'`,;+>#*/|])"
_HEADER = r"(?:Proc-Type: [0-9A-Z,]++|DEK-Info: [0-9A-Z-]++,[0-9A-Fa-f]++|[A-Z][A-Za-z-]*+: [^\n\\]*+)"
_LINE_END = r"[\x20\t\r\"'`,;+]*+(?:\n|\\++[nr]|\z)"
PRIVATE_KEY = (
    r"-{4,}+ ?BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)? ?-{4,}+"
    r"(?:(?:[^\x20-]++|\x20(?![a-z]{1,20} [a-z]{1,20}\b)|-{1,3}+(?!-)|-{4,}+(?! ?(?:BEGIN|END) ))*+-{4,}+ ?END (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)? ?-*+"
    rf"|(?:{_GLUE}*+{_HEADER})*+(?:{_GLUE}++[A-Za-z0-9+/=]{{20,}}+)++(?:{_LINE_END}{_GLUE}*+[A-Za-z0-9+/=]++(?={_LINE_END}))?+(?:{_GLUE}++=[A-Za-z0-9+/]{{4}})?+"
    rf"|{_LINE_END}{_GLUE}*+[A-Za-z0-9+/=]++(?={_LINE_END}))?+")

#: Settings whose names hold more than the words of the first rule, such as aws_secret_access_key or pwd, and what may follow them.
_SETTING = (r"(?:pwd|passphrase|(?:password|passwd|secret|token|api_?key)[_-][a-z0-9_-]{1,40}|(?:access|account|auth|encryption|master|private|shared|signing)[_-]?key)"
            r"[\"']?\x20*+(?:=>|[:=])\x20*+")
#: Quoted values need no digit, as prose has none there. Others do, so that "pwd: required" isn't one.
_SETTING_VALUE = r"(?:\"[^\"\s]{8,}+\"|'[^'\s]{8,}+'|(?![\"'])(?=[^\s\"',;0-9]*+[0-9])[^\s\"',;]{8,}+)"
#: Quoted passwords with characters that the first rule doesn't take.
_QUOTED = "|".join(rf"{q}(?=[A-Za-z0-9+/_.=-]*+[^A-Za-z0-9+/_.=\s{q}-])[^{q}\s]{{8,}}+{q}" for q in "\"'")

#: In the order in which findings with the same start are listed.
RULES = (
    Rule("assign", 1, r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
         r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", 1, "AKIA", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16}", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    Rule("private_key", 3, "PRIVATE KEY", PRIVATE_KEY),
    Rule("github", 1, r"gh[oprsu]_", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", 1, "xox", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", 1, "AIza", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", 1, "k_live_", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", 1, "eyJ", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", 3, "://", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]*+:[^\s/:@]++@", 0, 1),
    Rule("github_fine", 1, "github_pat_", r"github_pat_[A-Za-z0-9_]{22,}+"),
    Rule("model_key", 1, "sk-", r"(?<![A-Za-z0-9])sk-(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"),
    Rule("setting", 1, r"(?i)pwd|passphrase|secret|token|passw|key", rf"(?i)(?<![a-z]){_SETTING}{_SETTING_VALUE}"),
    Rule("quoted_password", 1, r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']",
         rf"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+(?:{_QUOTED})"),
)

#: Over so many tasks the rows of one text are spread when its findings are joined to them.
COPIES = 16

FINDINGS = "array<struct<start:int,stop:int,kind:string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


def rule_id(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES, wanted: Column | None = None) -> Column:
    """All findings in a string column, in the order of start and rule; positions in code points, ``stop`` exclusive.

    ``wanted`` limits each row to some rule ids. Null texts have no findings.
    """
    none = F.array().cast("array<struct<start:int,place:int,stop:int,kind:string>>")

    def apply(place: int, rule: Rule) -> Column:
        gate = F.contains(text, F.lit(rule.gate)) if rule.gate.replace(" ", "").replace("_", "").isalnum() else text.rlike(rule.gate)
        if wanted is not None:
            gate = F.array_contains(wanted, rule_id(rule)) & gate
        long = F.filter(matches(text, F.lit(rule.pattern), rule.group), lambda m: F.length(m["value"]) >= rule.least)
        return F.when(gate, F.transform(long, lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("place"), m["stop"].alias("stop"), F.lit(rule.kind).alias("kind")))).otherwise(none)

    found = F.array(*(apply(place, rule) for place, rule in enumerate(rules)))
    return F.transform(F.array_sort(F.flatten(found)), lambda s: F.struct(s["start"], s["stop"], s["kind"])).cast(FINDINGS)


def blob_id(text: Column) -> Column:
    """The content address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_blobs(spark: SparkSession, texts: DataFrame, ledger_path: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scans each different text of ``texts`` with the rule versions that the ledger lacks for it, and adds the results.

    Copies are dropped within each task before texts are shuffled, so a hot text costs one row a task.
    """
    current = F.array(*(F.lit(rule_id(r)) for r in rules))
    seen = _ledger(spark, ledger_path).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = texts.select(blob_id(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left")
    unseen = blobs.withColumn("rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))).where(F.size("rules") > 0)
    unseen.select("blob", "rules", find_secrets(F.col("text"), rules, F.col("rules")).alias("findings")).write.mode("append").parquet(ledger_path)


def findings_by_blob(spark: SparkSession, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, findings)`` of the texts in the ledger with findings of the given rule versions."""
    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))))
    current = F.array(*(F.lit(rule_id(r)) for r in rules))
    entries = _ledger(spark, ledger_path).where(F.size("findings") > 0)
    new = F.filter("findings", lambda f: F.exists(F.array_intersect("rules", current), lambda r: F.startswith(r, F.concat(f["kind"], F.lit("@")))))
    merged = entries.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list(new))).alias("all"))
    placed = F.array_sort(F.transform("all", lambda f: F.struct(f["start"].alias("start"), order[f["kind"]].alias("place"), f["stop"].alias("stop"), f["kind"].alias("kind"))))
    return merged.select("blob", F.transform(placed, lambda f: F.struct(f["start"], f["stop"], f["kind"])).cast(FINDINGS).alias("findings")).where(F.size("findings") > 0)


def with_secrets(spark: SparkSession, versions: DataFrame, ledger_path: str, text_col: str = "text", out_col: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (one row per path and revision) with a column of the findings in its text.

    Texts or rule versions new to the ledger at ``ledger_path`` are scanned first. Null and empty texts have no
    findings. Repeated rows all get theirs. A column already called ``out_col`` is replaced.
    """
    scan_new_blobs(spark, versions, ledger_path, text_col, rules)
    key, found, copy = hidden("blob"), hidden("findings"), hidden("copy")
    findings = findings_by_blob(spark, ledger_path, rules).toDF(key, found).withColumn(copy, F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    rows = versions.drop(out_col).withColumn(key, blob_id(F.col(text_col))).withColumn(copy, F.spark_partition_id() % COPIES)
    rows = rows.join(findings, [key, copy], "left")
    return rows.withColumn(out_col, F.coalesce(found, F.array().cast(FINDINGS))).drop(key, found, copy)


def redacted(text: Column, findings: Column) -> Column:
    """``text`` with each finding replaced by its kind in brackets; of findings that overlap, the first names the gap."""

    def step(done: Column, f: Column) -> Column:
        fresh = f["start"] >= done["at"]
        out = F.when(fresh, F.concat(done["out"], F.substring(text, done["at"] + 1, f["start"] - done["at"]), F.lit("["), f["kind"], F.lit("]")))
        return F.struct(F.greatest(done["at"], f["stop"]).alias("at"), out.otherwise(done["out"]).alias("out"))

    whole = F.aggregate(findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(findings) > 0, let(whole, lambda w: F.concat(w["out"], F.substring(text, w["at"] + 1, F.length(text))))).otherwise(text)
