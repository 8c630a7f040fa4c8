import random

import pytest

from bedpulse.llm.license_templates import TEMPLATES, LicenseTemplate
from bedpulse.llm.licenses import scan_licenses
from bedpulse.llm.queries import license_findings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_words,
    collect_by_id,
    make_documents,
    documents_from_texts,
    prose,
)

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LICENSE_NAMES = {
    "gpl": b"gnu general public license".split(),
    "apache": b"apache license".split(),
    "cc-by": b"cc by".split(),
    "mit": b"mit license".split(),
}


def detect_license_labels(spark, texts: list[str], **kwargs) -> list[set[str]]:
    rows_by_id = collect_by_id(
        scan_licenses(documents_from_texts(spark, texts), **kwargs)
    )
    return [
        {match.label for match in rows_by_id[n].licenses} for n in range(len(texts))
    ]


def test_finds_all_license_name_occurrences(spark, tmp_path):
    rng = random.Random(1)
    fragments = "GNU|general|General Public|license|License|apache|cc|BY|MIT|mité|licenses|x".split(
        "|"
    )
    texts = [None] + [
        "".join(
            rng.choice(fragments) + rng.choice(" \n-_.\xa0")
            for _ in range(rng.randrange(30))
        )
        for _ in range(1500)
    ]
    documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = collect_by_id(license_findings(spark, str(tmp_path)))
    assert {
        label for row in rows_by_id.values() for label in row.base_labels.split(",")
    } > set(LICENSE_NAMES)
    for n, tokens in enumerate(ascii_words(text, WORD_PATTERN) for text in texts):
        matches = [
            (position, label)
            for position in range(len(tokens))
            for label, name in LICENSE_NAMES.items()
            if tokens[position : position + len(name)] == name
        ]
        position_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        assert rows_by_id[n][1:] == (
            len(tokens),
            len(matches),
            *position_range,
            labels,
            labels,
            float(bool(matches)),
        )


def test_detects_every_template_embedded_in_text(spark):
    notices = [
        template.text.replace("{", "").replace("}", "") for template in TEMPLATES
    ]
    detected = detect_license_labels(
        spark, [f"{prose(30, text)}\n# {text}\n{prose(30, 1)}" for text in notices]
    )
    assert [
        template
        for template, labels in zip(TEMPLATES, detected)
        if template.label not in labels
    ] == []


def test_tolerates_small_edits_but_requires_key_phrases_and_positions(spark):
    template = LicenseTemplate(
        "own", "alpha beta gamma {key phrase} delta epsilon zeta {version 2} eta"
    )
    expected = {
        "alpha beta gamma key phrase delta epsilon zeta version 2 eta": True,
        "beta gamma key phrase two more delta CHANGED zeta version 2 eta": True,
        "alpha beta gamma key phrase delta epsilon zeta version 3 eta": False,
        "alpha beta gamma phrase key delta epsilon zeta version 2 eta": False,
        "key phrase a b c version 2 d e f g h alpha beta gamma delta epsilon zeta eta": False,
        "alpha beta gamma key phrase delta epsilon zeta": False,
        "version 2 eta": False,
    }
    detected = detect_license_labels(spark, list(expected), templates=[template])
    assert [bool(labels) for labels in detected] == list(expected.values())


def test_distinguishes_related_licenses(spark):
    expected = {
        "Under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "Under the GNU Lesser General Public License, version 2.1.": {"lgpl-2.1"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "Sie fährt mit dem Zug, and all rights are reserved.": set(),
    }
    assert detect_license_labels(spark, list(expected)) == list(expected.values())


def test_batch_without_license_words_in_first_megabyte(spark):
    docs_df = documents_from_texts(spark, [LONG_TEXT, "MIT License"]).coalesce(1)
    assert [len(row.licenses) for row in scan_licenses(docs_df).collect()] == [0, 1]


def test_edge_case_rows_and_empty_table(spark, odd, empty):
    rows = scan_licenses(
        odd.union(make_documents(spark, [(10, f"{LONG_TEXT} MIT License")]))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert (
            row.n_words == len(ascii_words(row.text, WORD_PATTERN))
            and row.label == "label"
        )
        assert row.licenses == (
            [("mit", True, 170_000, 1.0)] if row.doc_id == 10 else []
        )
    assert scan_licenses(empty).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(empty, [LicenseTemplate("own", "no braces")])
