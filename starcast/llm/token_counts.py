"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each text is split at context-independent pre-token boundaries into leaves of a few hundred
characters. A segment tree sums the leaves' character and token counts. An edit locates the
affected leaves by character count and re-encodes only those, plus any neighbour whose boundary it
touches. The sums in their ancestor nodes are then updated.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import null_to_empty
from starcast.llm.vocabulary import BroadcastVocabulary

LEAF_CHARS = 256
# Matches the end of a word, letter run or digit run. Depends only on the two adjacent characters.
BOUNDARY = r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
TREE_SCHEMA = "struct<chars array<int>, tokens array<int>>"
_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})

# (start, end, replacement)
Edit = tuple[int, int, str]

_split_into_leaves = regex.compile(
    rf"(?s).{{1,{LEAF_CHARS}}}.*?(?:{BOUNDARY}|\Z)"
).findall


def with_token_trees(
    docs: DataFrame, vocabulary: BroadcastVocabulary, text: str = "text"
) -> DataFrame:
    """Add `token_tree` and `n_tokens`, overwriting any existing columns with those names.

    This is the only pass that encodes whole texts; the result can be stored and edited later. Rows
    are processed independently. Special tokens are treated as ordinary text, and null as empty.
    """

    @F.arrow_udf(TREE_SCHEMA)
    def build_trees(texts: pa.Array) -> pa.Array:
        trees = (TokenTree.of(text.as_py(), vocabulary.value.count) for text in texts)
        return pa.array([(tree.chars, tree.tokens) for tree in trees], _TREE_TYPE)

    return _with_tree(docs, build_trees(null_to_empty(text)))


def apply_edits(
    docs: DataFrame,
    edits: Column | str,
    vocabulary: BroadcastVocabulary,
    text: str = "text",
) -> DataFrame:
    """Edit `with_token_trees` output: update the text, tree and count, and add `reencoded_chars`.

    `edits` is an array of `start, end, replacement`, with code point offsets into the current text.
    Edits may be in any order. Offsets are clamped to the text, and if two edits overlap, the later
    one starts where the earlier one ends. A null replacement deletes the span, and an edit with a
    null offset is ignored. Rows without edits are unchanged and their data is not sent to Python.
    """
    result_type = pa.struct(
        {"text": pa.string(), "tree": _TREE_TYPE, "work": pa.int64()}
    )

    @F.arrow_udf(f"text string, tree {TREE_SCHEMA}, work long")
    def edit_batch(rows: pa.Array) -> pa.Array:
        count_tokens = vocabulary.value.count
        return pa.array(
            [
                row and _edit_text_and_tree(count_tokens, **row)
                for row in rows.to_pylist()
            ],
            result_type,
        )

    edits = F.col(edits) if isinstance(edits, str) else edits
    udf_input = F.struct(
        null_to_empty(text).alias("text"), "token_tree", edits.alias("edits")
    )
    result = edit_batch(F.when(F.size(edits) > 0, udf_input))
    updated_cols = {
        text: F.coalesce(result["text"], text),
        "reencoded_chars": F.coalesce(result["work"], F.lit(0)),
    }
    return _with_tree(docs, F.coalesce(result["tree"], "token_tree"), **updated_cols)


def with_edits(docs: DataFrame, edits: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add a deduplicated `edits` array from a table of `id_col, start, end, replacement`."""
    edits_by_doc = edits.groupBy(id_col).agg(
        F.collect_set(F.struct("start", "end", "replacement")).alias("edits")
    )
    return docs.drop("edits").join(edits_by_doc, id_col, "left")


@dataclass
class TokenTree:
    """Segment tree in heap order: node 1 is the root, and leaves fill each list's second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, count_tokens: Callable[[str], int]) -> "TokenTree":
        """Build a tree by encoding the whole text."""
        leaves = _split_into_leaves(text)
        return cls(
            _build_sum_tree(map(len, leaves)),
            _build_sum_tree(map(count_tokens, leaves)),
        )

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character `offset`."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(
        self, changes: list[tuple[int, int, str]], count_tokens: Callable[[str], int]
    ) -> None:
        """Replace the text of each leaf range `first .. last`. Ranges must be disjoint and sorted.

        Only ancestor sums are updated, unless a new text needs more leaves than its range has. In
        that case the leaves shift and all sums are rebuilt, without any additional encoding.
        """
        ranges = [
            (first, last + 1, _split_into_leaves(text)) for first, last, text in changes
        ]
        fits_in_place = all(
            len(leaves) <= stop - first for first, stop, leaves in ranges
        )
        leaf_offset = len(self.chars) // 2
        for sums, measure in ((self.chars, len), (self.tokens, count_tokens)):
            for first, stop, leaves in reversed(ranges):
                sums[first:stop] = [
                    *map(measure, leaves),
                    *[0] * (stop - first - len(leaves)),
                ]
                while fits_in_place and first > 1:
                    first, stop = first // 2, (stop + 1) // 2
                    sums[first:stop] = [
                        sums[2 * n] + sums[2 * n + 1] for n in range(first, stop)
                    ]
            if not fits_in_place:
                sums[:] = _build_sum_tree(filter(None, sums[leaf_offset:]))


@dataclass
class _EditRegion:
    """A range of affected leaves `first .. last`, covering text offsets `start` to `stop`."""

    first: int
    start: int
    last: int = 0
    stop: int = 0
    edits: list[Edit] = field(default_factory=list)


def _edit_text_and_tree(
    count_tokens: Callable[[str], int], text: str, token_tree: dict, edits: list
) -> tuple:
    """Return the edited text, the updated tree sums and the number of re-encoded characters."""
    tree = TokenTree(**token_tree)
    sorted_edits = list(_normalise_edits(edits, len(text)))
    regions = []
    for start, end, replacement in sorted_edits:
        # Include the character on each side of the edit, since these determine leaf boundaries.
        first, first_start = tree.locate(max(start - 1, 0))
        last, last_start = tree.locate(min(end, max(len(text) - 1, 0)))
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, first_start))
        regions[-1].last, regions[-1].stop = last, last_start + tree.chars[last]
        regions[-1].edits.append((start, end, replacement))
    changes = [
        (r.first, r.last, _splice_text(text, r.edits, r.start, r.stop)) for r in regions
    ]
    tree.replace(changes, count_tokens)
    n_reencoded = sum(len(new_text) for *_, new_text in changes)
    return (
        _splice_text(text, sorted_edits, 0, len(text)),
        (tree.chars, tree.tokens),
        n_reencoded,
    )


def _normalise_edits(edits: list[dict | None], text_length: int) -> Iterable[Edit]:
    valid = (e for e in edits if e and e["start"] is not None and e["end"] is not None)
    cursor = 0
    for start, end, new_text in sorted(
        (e["start"], e["end"], e["replacement"] or "") for e in valid
    ):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        yield start, cursor, new_text


def _splice_text(text: str, edits: list[Edit], cursor: int, stop: int) -> str:
    parts = []
    for start, end, replacement in edits:
        parts += [text[cursor:start], replacement]
        cursor = end
    return "".join([*parts, text[cursor:stop]])


def _build_sum_tree(leaves: Iterable[int]) -> list[int]:
    values = list(leaves)
    capacity = 1 << max(len(values) - 1, 0).bit_length()
    sums = [0] * capacity + values + [0] * (capacity - len(values))
    for node in range(capacity - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _with_tree(docs: DataFrame, tree: Column, /, **extra_cols: Column) -> DataFrame:
    n_tokens = tree["tokens"][1].cast("long")
    return docs.withColumns({"token_tree": tree, "n_tokens": n_tokens, **extra_cols})
