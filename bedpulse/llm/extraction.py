"""Main text extraction from web pages using a recurrent block labeller.

A page is a sequence of leaf blocks, each encoded as a vector of its hashed tag path and hashed
words. A bidirectional LSTM reads the whole sequence and labels every block (Leonhardt, Anand and
Khosla: Boilerplate removal using a neural sequence labeling model, 2020).

Training is weakly supervised: labels come from pages whose markup has content landmarks. Most
examples are augmented by randomising class names, injecting or reordering blocks, and masking some
or all landmarks, so the labeller also generalises to pages without landmarks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.arrays import Ragged, prefix_sums, struct_array
from bedpulse.llm.documents import bounded_sample, sanitize_text
from bedpulse.llm.lstm import BiLstm
from bedpulse.llm.page_blocks import PATH_BITS, Block, Landmark, leaf_blocks, path_bits
from bedpulse.llm.tasks import MEGABYTE, map_texts
from bedpulse.llm.text import Words, lower_ascii, text_bytes

_TAG_CATEGORIES = {
    "p": 0,
    "li": 1,
    "td": 2,
    "blockquote": 3,
    "pre": 3,
    "h1": 4,
    "h2": 5,
    "h3": 5,
}
_WORD_BUCKETS = 32
_PATH, _TAG, _LANDMARK, _WORDS, _MEASURES = np.split(
    np.arange(PATH_BITS + 7 + 3 + _WORD_BUCKETS + 3),
    np.cumsum([PATH_BITS, 7, 3, _WORD_BUCKETS]),
)
_NUM_FEATURES = _MEASURES[-1] + 1
# Feature vector for each landmark, scaled to carry as much weight as an entire path.
_LANDMARK_VECTORS = np.diag([0, 3, 3])

_HIDDEN_UNITS = 24
_PAGES_PER_BATCH = 16
_BLOCKS_PER_EXAMPLE = 40

# Always included in the training set, in case no page in the corpus has a content landmark.
_PLAIN_PAGE = """
<html><body><header><a href=/>Home</a></header><nav><ul><li><a href=/a>News</a>
<li><a href=/b>About us</a><li><a href=/c>Contact</a></ul></nav>
<div class=ad>Order today, and pay nothing until spring.</div><article><h1>The title of it</h1>
<p>An article is mostly made of paragraphs, which have several sentences and only a few links. They
follow each other closely, and they share a place in the tree of the page.<h2>A heading</h2>
<p>Some are short.<p>Others go on for a while, because the writer has more to say about the matter
than would fit into a menu, a notice or the last line of a page.</article>
<aside><a href=/d>More stories like this</a></aside>
<footer>&copy; The site &middot; Made by a few people in their spare time.</footer></body></html>
"""


class _TrainingExample(NamedTuple):
    """The blocks of one training page. Blocks with the same tag path share an id in `places`."""

    features: np.ndarray
    landmarks: np.ndarray
    places: np.ndarray


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_page_bytes: int = 200_000,
    steps: int = 300,
) -> BiLstm:
    """Train on a sample of at most `max_pages` pages, each of at most `max_page_bytes`."""
    html = sanitize_text("html")
    small_pages_df = pages.select(
        F.when(F.octet_length(html) <= max_page_bytes, html).alias("html")
    )
    sample = bounded_sample(small_pages_df, "html", max_pages).toArrow()["html"]
    return _train_labeller(sample.drop_null().to_pylist(), steps)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add the main `text` of each row's `html`, along with `n_blocks` and `kept_blocks` counts.

    Kept blocks are joined in page order, separated by a blank line. Character references are
    decoded, and whitespace within a block is collapsed. Pages of any length and depth are parsed in
    full, even if malformed or truncated; a null or empty page yields an empty text.
    """
    fields = {"text": "string", "n_blocks": "bigint", "kept_blocks": "bigint"}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    extracted = map_texts(
        sanitize_text("html"),
        partial(_extract_batch_texts, labeller),
        schema,
        2 * MEGABYTE,
    )
    return pages.withColumns({name: extracted[name] for name in fields})


def _extract_batch_texts(labeller: BiLstm, htmls: pa.Array) -> pa.Array:
    pages = [leaf_blocks(html) for html in htmls.to_pylist()]
    sequences = Ragged(
        _extract_features([*chain(*pages)]), prefix_sums([*map(len, pages)])
    )
    keep_mask = sequences.holding((labeller.logits(sequences) > 0).astype(np.int64))
    texts = [
        "\n\n".join(block.text for block in compress(blocks, labels.tolist()))
        for blocks, labels in zip(pages, keep_mask.rows())
    ]
    return struct_array(
        text=pa.array(texts), n_blocks=keep_mask.sizes, kept_blocks=keep_mask.sums()
    )


def _encode_paths(paths: list[int]) -> np.ndarray:
    packed = b"".join(path.to_bytes(PATH_BITS // 8) for path in paths)
    return np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, PATH_BITS)


def _sqrt_normalize(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(
        vectors / np.maximum(vectors.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def _extract_features(blocks: list[Block]) -> np.ndarray:
    features = np.zeros((len(blocks), _NUM_FEATURES), np.float32)
    rows = np.arange(len(blocks))
    if not blocks:
        return features
    texts, elements, link_densities = zip(*blocks)
    tags, paths, landmarks, *_ = zip(*elements)
    features[:, _PATH] = _sqrt_normalize(_encode_paths(paths))
    features[rows, _TAG[[_TAG_CATEGORIES.get(tag, -1) for tag in tags]]] = 1
    features[:, _LANDMARK] = _LANDMARK_VECTORS[list(landmarks)]

    encoded = lower_ascii(text_bytes(pa.array(texts)))
    words = Words.of(encoded).hashes()
    flat_indices = (
        words.owners() * _WORD_BUCKETS + words.values.view(np.int64) % _WORD_BUCKETS
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS)
    features[:, _WORDS] = _sqrt_normalize(counts.reshape(-1, _WORD_BUCKETS))
    ends_sentence = np.isin(encoded.values[encoded.offsets[1:] - 1], list(b".!?"))
    log_length = np.log1p(np.minimum(words.sizes, 200)) / 2
    features[:, _MEASURES] = np.column_stack(
        [log_length, link_densities, ends_sentence]
    )
    return features


def _train_labeller(htmls: list[str], steps: int) -> BiLstm:
    rng = np.random.default_rng(0)
    parsed_pages = map(leaf_blocks, [_PLAIN_PAGE, *htmls])
    examples = [
        _build_training_example(blocks, rng)
        for blocks in parsed_pages
        if any(block.element.landmark == Landmark.CONTENT for block in blocks)
    ]
    labeller = BiLstm.untrained(_NUM_FEATURES, _HIDDEN_UNITS, rng)
    labeller.fit(
        _generate_training_batches(examples, rng), np.linspace(0.02, 0.002, steps)
    )
    return labeller


def _build_training_example(
    blocks: list[Block], rng: np.random.Generator
) -> _TrainingExample:
    """Build a training example, downsampling long pages in favour of blocks with rare paths."""
    paths = [block.element.path for block in blocks]
    path_to_id = {path: path_id for path_id, path in enumerate(dict.fromkeys(paths))}
    path_ids = np.array([path_to_id[path] for path in paths])
    sort_keys = rng.random(len(blocks)) * np.bincount(path_ids)[path_ids]
    sampled_rows = np.sort(np.argsort(sort_keys)[:_BLOCKS_PER_EXAMPLE])
    blocks = [blocks[row] for row in sampled_rows]
    landmarks = np.array([block.element.landmark for block in blocks])
    return _TrainingExample(
        _extract_features(blocks),
        landmarks,
        np.unique_inverse(path_ids[sampled_rows]).inverse_indices,
    )


def _generate_training_batches(
    examples: list[_TrainingExample], rng: np.random.Generator
) -> Iterator[tuple[Ragged, np.ndarray]]:
    while True:
        batch_indices = rng.integers(len(examples), size=_PAGES_PER_BATCH)
        features, labels = zip(
            *(_augment_example(examples[i], rng) for i in batch_indices)
        )
        sequences = Ragged(np.concatenate(features), prefix_sums([*map(len, labels)]))
        yield sequences, np.concatenate(labels)


def _inject_blocks(
    example: _TrainingExample, rng: np.random.Generator
) -> _TrainingExample:
    """Insert a copy of a span of blocks with the opposite landmark.

    This simulates prose in boilerplate (such as comments) or links in the main content.
    """
    start = rng.integers(len(example.places))
    copied_rows = np.arange(start, min(start + rng.integers(1, 8), len(example.places)))
    content_rows = np.flatnonzero(example.landmarks == Landmark.CONTENT)
    as_boilerplate = start in content_rows or not len(content_rows)
    insert_at = (
        rng.integers(len(example.places) + 1)
        if as_boilerplate
        else rng.choice(content_rows) + 1
    )
    rows = np.insert(np.arange(len(example.places)), insert_at, copied_rows)
    augmented = _TrainingExample(*(values[rows] for values in example))
    landmark = Landmark.FURNITURE if as_boilerplate else Landmark.CONTENT
    augmented.landmarks[insert_at : insert_at + len(copied_rows)] = landmark
    augmented.places[insert_at : insert_at + len(copied_rows)] = (
        example.places.max() + 1
    )
    return augmented


def _augment_layout(
    example: _TrainingExample, rng: np.random.Generator, shuffles: bool
) -> _TrainingExample:
    """Randomly drop or repeat blocks grouped by path, and reorder the groups if `shuffles`."""
    num_paths = example.places.max() + 1
    keep_mask = rng.random(num_paths) > 0.8 * rng.random()
    repeats = (keep_mask * rng.choice([1, 1, 1, 3], num_paths))[example.places]
    rows = np.repeat(np.arange(len(repeats)), repeats if repeats.any() else 1)
    rows = np.sort(rng.permutation(rows)[:_BLOCKS_PER_EXAMPLE])
    if shuffles:
        rows = rows[
            np.argsort(rng.permutation(num_paths)[example.places[rows]], kind="stable")
        ]
    return _TrainingExample(*(values[rows] for values in example))


def _augment_example(
    example: _TrainingExample, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return features augmented to simulate another site's markup, along with the true labels."""
    mask_content, mask_boilerplate = rng.random(2) < (0.4, 0.5)
    # Only inject or reorder blocks if at least one landmark type still distinguishes them.
    has_landmarks = not (mask_content and mask_boilerplate)
    for _ in range(rng.integers(4) * has_landmarks):
        example = _inject_blocks(example, rng)
    if rng.random() < 0.5:
        example = _augment_layout(example, rng, shuffles=has_landmarks)
    labels = example.landmarks == Landmark.CONTENT
    masked = np.where(labels, mask_content, mask_boilerplate)
    if not mask_content:
        # Most sites mark only some of their boilerplate with landmarks.
        unmarked_paths = rng.random(example.places.max() + 1) < 0.6 * rng.random()
        masked |= unmarked_paths[example.places] & ~labels

    features = example.features.copy()
    features[:, _LANDMARK] = _LANDMARK_VECTORS[
        np.where(masked, Landmark.NONE, example.landmarks)
    ]
    paths = features[:, _PATH] > 0
    paths[masked] = _encode_paths([path_bits("html", "body", "div")])
    path_noise = rng.random((example.places.max() + 1, PATH_BITS)) < rng.random() / 16
    features[:, _PATH] = _sqrt_normalize(paths | path_noise[example.places])
    if rng.random() < 0.3:
        features[np.ix_(masked, _TAG)] = _TAG == _TAG[-1]
    if rng.random() < 0.3:
        features[:, _WORDS] = features[:, rng.permutation(_WORDS)]
    return features, labels
