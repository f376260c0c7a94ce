"""Finding credentials in texts: fixed patterns, and formats learnt from what the patterns find.

The patterns name credentials only by their surroundings or by a well-known start. Their finds serve
as labelled examples: for each kind a probabilistic automaton learns how such values are built.
Every other long run of credential characters is then scored by how much likelier a learnt format
makes it than ordinary text does, which finds credentials that nothing announces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.automata import Automaton
from spindle.llm.tables import read, stored

#: Kinds of spans in the order in which ties are listed; the last is what the automata add.
KINDS = ("assign", "access", "hex", "format")
#: Least length of a run of credential characters that is scored.
CANDIDATE = 16
#: Most examples per automaton: the value with the least hash from each of so many equal shares.
EXAMPLES = 500
#: How much likelier (log of the ratio) a format must be than ordinary text.
EVIDENCE = 12.0

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % CANDIDATE)

_SPAN = "struct<kind:int,start:long,stop:long,value:string>"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, value)`` of the fixed patterns in a text, by start and then kind.

    A name with a value too short is dropped together with what it matched, as is a short key.
    """
    found = [(0, m.start(), m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def candidate_runs(text: str, spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int]]:
    """``(start, end)`` of the runs of credential characters that are long enough, without what the patterns found."""
    found = []
    for run in _RUN.finditer(text):
        start = run.start()
        for _, low, high, _ in spans:  # by start
            if low < run.end() and start < high:
                found.append((start, low))
                start = high
        found.append((start, run.end()))
    return [(a, b) for a, b in found if b - a >= CANDIDATE]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("stop", pa.int64()), ("value", pa.string())])
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            base, runs = [], []
            for text in part.column(1).to_pylist():
                text = text or ""
                spans = pattern_spans(text)
                base.append([dict(zip(("kind", "start", "stop", "value"), s)) for s in spans])
                runs.append([{"kind": 3, "start": a, "stop": b, "value": text[a:b]} for a, b in candidate_runs(text, spans)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(base, pa.list_(span)), pa.array(runs, pa.list_(span))], ["id", "base", "runs"])


def learnt_formats(found: DataFrame) -> tuple[list[Automaton], Automaton]:
    """One automaton for each kind of pattern with examples, and one for ordinary runs."""
    spans = found.select(F.explode("base").alias("s")).unionByName(found.select(F.explode("runs").alias("s")))
    values = spans.select("s.kind", "s.value", F.xxhash64("s.value").alias("h"))
    least = values.groupBy("kind", F.pmod("h", F.lit(EXAMPLES)).alias("share")).agg(F.min_by("value", "h").alias("value"))
    examples: dict[int, list[str]] = {}
    for row in least.orderBy("kind", "share").collect():
        examples.setdefault(row["kind"], []).append(row["value"])
    runs = examples.pop(3, [])
    formats, ordinary = [Automaton(examples[k]) for k in sorted(examples)], Automaton(runs)
    # Some of these runs are credentials themselves and must not count as ordinary.
    return formats, Automaton(r for r in runs if format_evidence(r, formats, ordinary) <= 0)


def format_evidence(value: str, formats: list[Automaton], ordinary: Automaton) -> float:
    """Log-likelihood of the best format over that of ordinary text."""
    return max((f.log_likelihood(value) for f in formats), default=float("-inf")) - ordinary.log_likelihood(value)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``<doc_id>, base, extra``: the credentials in every text, one row per input row.

    Both columns are arrays of ``kind, start, stop, value``: what the patterns find, by start and kind,
    and what only a learnt format finds. Positions are code points, ``stop`` is exclusive and ``kind``
    counts through ``KINDS``. Null and empty texts have no spans; without any example there are no
    formats and so no extra spans. Other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    found = stored(rows.mapInArrow(_scan, f"id {id_type}, base array<{_SPAN}>, runs array<{_SPAN}>"), "secret-candidates")
    shared = docs.sparkSession.sparkContext.broadcast(learnt_formats(found))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats, ordinary = shared.value
        for batch in batches:
            extra = [[r for r in runs if format_evidence(r["value"], formats, ordinary) > EVIDENCE] for runs in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(extra, batch.column(2).type)], ["id", "base", "extra"])

    return found.mapInArrow(score, f"id {id_type}, base array<{_SPAN}>, extra array<{_SPAN}>").withColumnRenamed("id", doc_id)


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = scan_secrets(read(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    def counted(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    by_start = F.transform(F.concat("base", "extra"), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    return found.select(
        "doc_id", counted(0).alias("n_assign"), counted(1).alias("n_access"), counted(2).alias("n_hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.array_sort(by_start)).alias("spans"),
    )
