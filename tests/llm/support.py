"""Synthetic documents and naive reference implementations for testing the text operators."""

import random

import pyarrow.parquet as pq
import xxhash

from tests.support import assert_same_rows, run_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt _place anchor base data digest doc features fingerprint group host key kept label "
    "parts path payload point predicted range score segment spans start unwanted_id words"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñ".split()


def prose(seed, words=60):
    """Generate deterministic synthetic text that differs for each seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in tokens)


def documents(build, texts, source="one"):
    """Build a documents DataFrame from (id, text) pairs or from texts numbered from 0."""
    pairs = (
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    )
    rows = [(doc_id, text, "en", source, len(text or "")) for doc_id, text in pairs]
    return build.frame(DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def stored(data_dir, table, key_col, value_col):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def assert_agrees_with_sql(df, query, data_dir):
    """Assert that the DataFrame matches the SQL result on the columns the query returns."""
    columns, expected = run_sql(query, data_dir)
    assert expected and df.columns[: len(columns)] == columns
    assert_same_rows(df.select(*columns).collect(), expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_repeated_spans(texts, width=100):
    """Find the maximal repeated spans in each text by tracking every sliding window seen."""
    seen, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - width + 1):
            window = data[start : start + width]
            if window in seen:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + width))
            seen.add(window)
        spans_by_doc[doc_id] = spans
    return spans_by_doc


def split_around_spans(text, spans):
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def reference_simhash(text):
    lowercased = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowercased.encode().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
