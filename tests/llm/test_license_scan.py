import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from epipanel.llm import queries
from epipanel.llm.alignment import NGRAM_SIZE, WINNOW_WINDOW_SIZE, align, winnow
from epipanel.llm.license_scan import TemplateIndex, find_licenses
from epipanel.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_by_doc_id,
    prose,
    read_sample_table,
    with_ids,
)

MIT_WORDS = TEMPLATES[0].text.split()
LICENSE_BY_NOTICE = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-Proprietary",
}


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(TEMPLATES, min_coverage=0.7)

    def find_matches(*texts):
        return [
            [tuple(match.values()) for match in matches]
            for matches in index.scan(pa.array(texts))
        ]

    return find_matches


def test_winnowing_guarantees_shared_fingerprint_for_common_substring():
    rng = np.random.default_rng(0)
    text = rng.integers(97, 123, 5_000).astype(np.uint16)
    fingerprints, positions = winnow(text)
    assert len(fingerprints) == pytest.approx(
        len(text) * 2 / (WINNOW_WINDOW_SIZE + 1), rel=0.1
    )
    assert np.diff(positions).max() <= WINNOW_WINDOW_SIZE
    for start in range(0, 4_900, 7):
        assert np.isin(
            winnow(text[start : start + NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1])[0],
            fingerprints,
        ).any()


def test_alignment_scores_match_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(200):
        n, band_width = rng.integers(1, 12, 2)
        template = rng.integers(3, size=n)
        words = rng.integers(3, size=n + band_width - 1)
        dp = {}
        for i in range(n):
            for j in range(i, i + band_width):
                diagonal_score = dp.get((i - 1, j - 1), 0) + (
                    2 if template[i] == words[j] else -1
                )
                gap_score = max(dp.get((i - 1, j), 0), dp.get((i, j - 1), 0)) - 1
                dp[i, j] = max(0, diagonal_score, gap_score)
        score, pairs = align(template, words, band_width)
        assert score == max(dp.values())
        assert (template[pairs[:, 0]] == words[pairs[:, 1]]).all()
        assert (np.diff(pairs, axis=0) > 0).all()


def test_each_template_matches_only_its_own_license(scan):
    texts = [
        f"{prose(30)} {re.sub('[{}]', '', text)} {prose(30, 1)}"
        for _, text in TEMPLATES
    ]
    actual = [[(match[0], match[3]) for match in matches] for matches in scan(*texts)]
    assert actual == [[(spdx_id, 1.0)] for spdx_id, _ in TEMPLATES]


def test_spans_use_code_point_offsets_and_ignore_formatting(scan):
    notice = "RELEASED\n * under the “MIT”\n * license"
    text = f"😀 é: {notice}. All rights reserved. All rights reserved."
    assert [text[start:end] for _, start, end, _ in scan("before", text)[1]] == [
        notice,
        "All rights reserved",
        "All rights reserved",
    ]


def test_edited_license_matches_with_lower_coverage(scan):
    # The license is deliberately altered for the test.
    edited_words = [
        *MIT_WORDS[:40],
        *prose(12).split(),
        *MIT_WORDS[40:90],
        *MIT_WORDS[110:],
    ]
    ((spdx_id, start, end, coverage),) = scan(text := " ".join(edited_words))[0]
    assert (spdx_id, start, end) == ("MIT", 0, len(text) - 1)
    assert coverage == pytest.approx(1 - 20 / len(MIT_WORDS), abs=0.01)


def test_partial_and_unrelated_texts_do_not_match(scan):
    notice_fragments = ["Released under the", "MIT License"]
    other_texts = [
        "Released under the Frobnitz License",
        " ".join(MIT_WORDS[:50]),
        prose(20_000),
    ]
    assert not any(scan(*notice_fragments, *other_texts))


def test_custom_templates_support_non_latin_scripts(spark):
    custom_templates = [LicenseTemplate("House", "Все права {защищены} законом")]
    result_df = find_licenses(
        documents(spark, ["© ВСЕ ПРАВА ЗАЩИЩЕНЫ ЗАКОНОМ"]), custom_templates
    )
    assert [tuple(match) for match in result_df.first().licenses] == [
        ("House", 2, 28, 1.0)
    ]
    with pytest.raises(ValueError, match="too short"):
        TemplateIndex([LicenseTemplate("Tiny", "Mine")], 0.7)


def test_handles_edge_case_inputs(spark):
    long_text = f"{prose(400_000)} All rights reserved."
    matches = collect_column_by_doc_id(
        find_licenses(documents(spark, [*EDGE_CASE_TEXTS, long_text])), "licenses"
    )
    assert not any(matches[:-1]) and matches[-1][0].end == len(long_text) - 1

    rows = [(None, "All rights reserved"), (1, ""), (1, "")]
    docs = with_ids(spark, rows).withColumn("Licenses", lit(0)).repartition(3)
    assert sorted(len(row.licenses) for row in find_licenses(docs).collect()) == [
        0,
        0,
        1,
    ]
    assert find_licenses(docs.limit(0)).isEmpty()


def test_sample_report_matches_regex_search(spark, sample_dir):
    report = {
        row.doc_id: row
        for row in queries.license_findings(spark, str(sample_dir)).collect()
    }
    for doc in read_sample_table(sample_dir):
        text, row = doc["text"] or "", report[doc["doc_id"]]
        for notice, spdx_id in LICENSE_BY_NOTICE.items():
            for match in re.finditer(re.escape(notice), text):
                assert f"{spdx_id}:{match.start()}:{match.end()}" in row.spans.split(
                    ","
                )
        assert re.search("(?i)licen|rights", text) or not row.n_matches
