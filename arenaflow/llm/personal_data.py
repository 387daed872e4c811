"""Personal data in texts: fixed patterns, and a character tagger for forms that the patterns miss.

The tagger learns from a bounded sample of documents: from the spans that the patterns label, and from the same spans
rewritten in forms that the patterns don't match. A text is then read in overlapping windows. Each window is decoded by itself, and the windows' spans are reconciled over the whole
text: a span cut off by a window's edge is left to the neighbour that sees it whole, or joined with its other
part if none does; pattern spans stand, and of overlapping new spans the surest one stays. Windows without a
digit or an @ sign are skipped unless a cut span goes on in them, since no span of any kind can lie in them whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts
from arenaflow.llm.char_tagger import PAD, Tagger, codes
from arenaflow.llm.personal_forms import rewritten
from arenaflow.llm.personal_patterns import KINDS, SIGN, Span, find, ordered

WIDTH, STRIDE = 96, 48  # of the windows; a span of up to STRIDE characters lies whole in one of them, others may not
SAMPLE = 1500  # documents with a digit or an @ sign that the tagger learns from, at most
TRAINING, PER_TEXT = 3000, 40  # windows that the tagger learns from, at most: of all texts, and of one
EPOCHS = 10
SURE = 0.9  # least mean probability of a new span's tags
LEAST = {"email": (1, "@"), "ip": (4, "."), "card": (12, ""), "phone": (8, "")}  # digits or signs a new span needs


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and character codes of the windows that hold a digit or an @ sign."""
    c = codes(text)
    sign = np.concatenate(([0], np.cumsum(((c >= 16) & (c <= 25)) | (c == 32))))
    starts = np.arange(0, max(len(c) - WIDTH + STRIDE, 1), STRIDE)
    starts = starts[sign[np.minimum(starts + WIDTH, len(c))] > sign[starts]]
    return starts, cut_out(c, starts)


def cut_out(c: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The character codes of the windows at ``starts``, padded after the text's end."""
    return np.concatenate((c, np.full(WIDTH, PAD)))[starts[:, None] + np.arange(WIDTH)]


def tags_of(spans: list[Span], size: int) -> np.ndarray:
    """Tag 0 is outside; kind k begins with tag 2k+1 and goes on with 2k+2. Later spans yield to earlier ones."""
    out = np.zeros(size + WIDTH, np.int64)
    for s in reversed(spans):
        k = KINDS.index(s.kind)
        out[s.start : s.end] = 2 * k + 2
        out[s.start] = 2 * k + 1
    return out


def choose(x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """Indices of at most ``most`` distinct windows with codes ``x`` and tags ``y``, by a hash of their characters.

    Windows without a span get up to half of the places, but no more than there are windows with one (or 100).
    """
    at = np.arange(len(x)) * WIDTH
    hashes = texts.span_hashes(texts.rolling(x.astype(np.uint8).ravel()), at, at + WIDTH)
    order = np.unique(hashes, return_index=True)[1]
    some = y[order].any(1)
    others = order[~some][: min(max(some.sum(), 100), most // 2)]
    return np.concatenate((order[some][: most - len(others)], others))


def training_windows(sample: Iterable[str], most: int, per_text: int) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of at most ``most`` windows of the texts, and of at most ``per_text`` of one text.

    Half of one text's windows are taken from the text as it is, the others from the text with its spans rewritten.
    """
    x, y = [np.zeros((0, WIDTH), np.int64)], [np.zeros((0, WIDTH), np.int64)]
    for text in sample:
        spans = find(text)
        forms = [(text, spans)] + ([rewritten(text, spans, Random(len(text)))] if spans else [])
        for form, known in forms:
            starts, codes_ = windows(form)
            tags = tags_of(known, len(form))[starts[:, None] + np.arange(WIDTH)]
            own = choose(codes_, tags, per_text // len(forms))
            x.append(codes_[own])
            y.append(tags[own])
    xs, ys = np.concatenate(x), np.concatenate(y)
    chosen = choose(xs, ys, most)
    return xs[chosen], ys[chosen]


def train(
    docs: DataFrame, sample: int = SAMPLE, training: int = TRAINING, per_text: int = PER_TEXT
) -> Tagger | None:
    """Learn from the pattern spans of at most ``sample`` documents chosen by a hash of their text.

    Of their windows at most ``training`` are used, and at most ``per_text`` of one document, so that neither the
    size of the corpus nor a single long text decides what is learned. None when the sample holds no span at all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = (data.decode() for batch in batches for data in batch.column("text").to_pylist())
        x, y = training_windows(sampled, training, per_text)
        model = Tagger(2 * len(KINDS) + 1).fit(x, y, EPOCHS).p if y.any() else None
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    signed = docs.select("text").where(F.col("text").rlike("[0-9@]")).withColumn("order", F.xxhash64("text"))
    # The bound on the hashes is found first, so that only the sample's own texts are moved.
    last = signed.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    rows = signed.where(F.col("order") <= F.lit(last)).groupBy("order").agg(F.min("text").alias("text"))
    rows = rows.repartition(1).sortWithinPartitions("order").select(F.col("text").cast("binary").alias("text"))
    row = rows.mapInArrow(run, "model binary").first()
    params = row and pickle.loads(row["model"])
    if not params:
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.p, tagger.m = params, {}
    return tagger


def tagged_spans(text: str, base: list[Span], starts: np.ndarray, tags: np.ndarray, sure: np.ndarray) -> list[Span]:
    """New spans from the decoded windows of one text, reconciled with each other and with ``base``.

    ``starts`` ascend. A part cut at the end of one window is joined with the part of its kind that the next begins with.
    """
    found: dict[Span, float] = {}
    open_part = None  # the last window's start, and the span that its end cuts, with the probabilities of its tags
    for start, row, p in zip(starts.tolist(), tags, sure):
        before, open_part = open_part, None
        edge = np.flatnonzero(np.diff((row + 1) // 2, prepend=0, append=0) | (row % 2 == 1).astype(int).tolist() + [0])
        for a, b in zip(edge[:-1], edge[1:]):
            if not row[a]:
                continue
            span, chances = Span(start + int(a), min(start + int(b), len(text)), KINDS[(row[a] - 1) // 2]), p[a:b]
            if a == 0 and start > 0:
                if before is None or before[0] != start - STRIDE or before[1].kind != span.kind:
                    continue
                if before[1].start >= span.end:  # another span, which this window sees from its start
                    continue
                span = Span(before[1].start, span.end, span.kind)
                chances = np.concatenate((before[2], chances))
            if b == WIDTH and start + WIDTH < len(text):
                open_part = start, span, chances
            else:
                found[span] = max(found.get(span, 0), float(chances.mean()))
    kept: list[Span] = []
    for span, p in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        piece = text[span.start : span.end]
        digits, sign = LEAST[span.kind]
        enough = sum(c in "0123456789@" for c in piece) >= digits and sign in piece
        if p >= SURE and enough and all(span.end <= o.start or o.end <= span.start for o in [*base, *kept]):
            kept.append(span)
    return kept


def decoded(queue: list[str], tagger: Tagger) -> list[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """For each text the tags of its windows and their probabilities, by the window's start.

    Where an edge cuts a span, the neighbour on that side is decoded too, even without a digit or an @ sign.
    """
    out: list[dict[int, tuple[np.ndarray, np.ndarray]]] = [{} for _ in queue]
    cut = [windows(text) for text in queue]
    while cut:
        at = [(n, start) for n, (starts, _) in enumerate(cut) for start in starts.tolist()]
        x = np.concatenate([c for _, c in cut])
        for i in range(0, len(x), 512):
            for (n, start), tags, sure in zip(at[i : i + 512], *tagger.decode(x[i : i + 512])):
                out[n][start] = tags, sure
        more: list[set[int]] = [set() for _ in queue]
        for n, start in at:
            tags = out[n][start][0]
            more[n] |= {start - STRIDE} if tags[0] and start > 0 else set()
            more[n] |= {start + STRIDE} if tags[-1] and start + WIDTH < len(queue[n]) else set()
        left = [np.array(sorted(m - o.keys()), np.int64) for m, o in zip(more, out)]
        cut = [(s, cut_out(codes(t) if len(s) else codes(""), s)) for t, s in zip(queue, left)] if any(map(len, left)) else []
    return out


def spans_of(batch: list[bytes], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and all spans."""
    out, queue = [], {}
    for data in batch:
        text = data.decode() if SIGN.search(data) else ""
        base = find(text) if text else []
        if text and tagger:
            queue[len(out)] = text
        out.append((base, base))
    for (i, text), rows in zip(queue.items(), decoded([*queue.values()], tagger) if queue else []):
        base, starts = out[i][0], sorted(rows)
        tags, sure = zip(*(rows[s] for s in starts))
        out[i] = base, ordered(base + tagged_spans(text, base, np.array(starts), tags, sure))
    return out


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_personal_data(
    df: DataFrame, tagger: Tagger | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, pattern spans per kind (``n_email`` ...), ``base``, and ``spans`` (all).

    Spans are written kind:start:end in characters, by start, joined by commas. Null and empty texts have none.
    Repeated rows are searched again, and other columns are ignored.
    """
    texts.prepare(df.sparkSession)

    def run(batch: pa.RecordBatch) -> dict:
        both = spans_of(batch.column("text").to_pylist(), tagger)
        counts = {f"n_{k}": [sum(s.kind == k for s in base) for base, _ in both] for k in KINDS}
        return {"doc_id": batch.column("doc_id")} | counts | {
            "base": [listed(base) for base, _ in both], "spans": [listed(spans) for _, spans in both]
        }

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string"
    return texts.map_texts(df, texts.text_columns(id_column, text_column), schema, run)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with a mark such as <EMAIL> in place of each span; overlapping spans get one mark."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at : s.start], f"<{s.kind.upper()}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by marks; ``n_chars``, if there is one, follows the new text.

    Null texts stay null, and repeated rows are redacted alike.
    """
    texts.prepare(spark)
    tagger = train(docs)
    at = docs.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = batch.column("text").to_pylist()
        both = spans_of([(t or "").encode() for t in raw], tagger)
        new = pa.array([t if t is None else redacted(t, s) for t, (_, s) in zip(raw, both)], batch.schema.field(at).type)
        return batch.set_column(at, batch.schema.field(at), new)

    out = texts.map_texts(docs, [F.col(c) for c in docs.columns], docs.schema, run)
    if "n_chars" not in docs.columns:
        return out
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data spans of every document, with a digest of the pattern spans."""
    docs = texts.read_documents(spark, folder)
    found = find_personal_data(docs, train(docs))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
