"""Test MinHash LSH license detection against a brute-force comparison of all documents and templates."""

import re
from random import Random

from skyarc.llm.license_texts import TEMPLATES
from skyarc.llm.licenses import (
    BandingConfig,
    find_licenses,
    build_license_templates,
    read_license_templates,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_no_python_or_cross_joins,
    generate_prose,
    table,
    generate_words,
)
from tests.support.compare import assert_same_rows
from tests.support.data import collect_rows


def build_shingles(text: str) -> set:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


def test_noisy_license_texts_match_brute_force(spark, any_limits, capsys):
    rng = Random(1)
    # Both the licenses and the noise (randomly dropped words) are synthetic.
    license_words = {
        f"licence-{size}": generate_words(rng, size, "south")
        for size in (3, 4, 5, 7, 12, 40, 300)
    }
    rows = []
    for doc_id in range(300):
        drop_rate = rng.choice([0, 0.03, 0.08])
        retained_words = [
            word
            for word in rng.choice(list(license_words.values()))
            if rng.random() >= drop_rate
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *generate_words(rng, doc_id % 7),
                        *retained_words,
                        *generate_words(rng, doc_id % 5),
                    ]
                ),
            )
        )

    expected = [
        {
            "doc_id": doc_id,
            "license": name,
            "containment": num_shared / len(template_shingles),
            "shared_shingles": num_shared,
        }
        for name, words in license_words.items()
        for doc_id, text in rows
        if (
            num_shared := len(
                build_shingles(text)
                & (template_shingles := build_shingles(" ".join(words)))
            )
        )
        / len(template_shingles)
        >= 0.8
        if len(template_shingles) >= 12 or num_shared == len(template_shingles)
    ]
    templates_df = build_license_templates(
        spark, {name: [" ".join(words)] for name, words in license_words.items()}
    )
    matches_df = find_licenses(table(spark, rows), templates_df)
    assert 150 < len(expected) < 300
    assert_same_rows(collect_rows(matches_df), expected)
    assert_no_python_or_cross_joins(matches_df, capsys)


def test_built_in_templates_match_only_their_own_license(spark):
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    rows = [
        (doc_id, f"{generate_prose(Random(doc_id), 20)}\n{text.upper()}")
        for doc_id, (_, text) in enumerate(templates)
    ]
    matches_df = find_licenses(
        table(spark, rows), build_license_templates(spark)
    ).select("doc_id", "license")
    assert sorted(matches_df.collect()) == [
        (doc_id, name) for doc_id, (name, _) in enumerate(templates)
    ]


def test_edge_case_rows(spark):
    long_text = generate_prose(Random(2), 50_000) + " // Use as\n// you please"
    texts = [None, "", "two words", long_text, "use as you please, twin text here"]
    rows = [
        (doc_id, text, "clash")
        for doc_id, text in [
            *enumerate(texts),
            (4, texts[4]),
            (None, "use as you please"),
        ]
    ]
    templates = {
        "free": ["Use as you please."] * 2,
        "a": ["twin text here"],
        "b": ["Twin text here", "two words", None],
    }
    matches_df = find_licenses(
        table(spark, rows, f"{TEXT_SCHEMA}, words string"),
        build_license_templates(spark, templates),
    )
    expected = [(None, "free"), (3, "free"), (4, "a"), (4, "b"), (4, "free")]
    assert (
        matches_df.select("doc_id", "license").orderBy("doc_id", "license").collect()
        == expected
    )


def test_band_count_is_minimal_for_target_miss_probability():
    for config in (BandingConfig(), BandingConfig(rows=3, miss=1e-6)):
        band_miss_prob = 1 - 0.5**config.rows
        assert (
            band_miss_prob**config.bands
            <= config.miss
            < band_miss_prob ** (config.bands - 1)
        )


def test_empty_inputs_return_no_rows(spark):
    assert (
        find_licenses(table(spark, []), build_license_templates(spark)).collect() == []
    )
    assert (
        find_licenses(
            table(spark, [(1, "all rights reserved")]),
            build_license_templates(spark, {}),
        ).collect()
        == []
    )


def test_spdx_tag_matches_only_exact_license(spark):
    names = sorted(TEMPLATES)
    tagged_texts = [
        f"// SPDX-License-Identifier: {name}\nint main();"
        for name in [*names, "MIT-CMU", "BSD-4-Clause"]
    ]
    matches_df = find_licenses(
        table(spark, enumerate(tagged_texts)), build_license_templates(spark)
    )
    assert sorted(matches_df.select("doc_id", "license").collect()) == list(
        enumerate(names)
    )


def test_common_license_notices(spark):
    cases = {
        "under the GNU Library General Public License, version 2": ["LGPL-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (GPL-2.0-or-later AND MIT-0) OR LGPL-2.1+": [
            "GPL-2.0",
            "LGPL-2.1",
            "MIT-0",
        ],
        "License: MIT.": ["MIT"],
        '{"license": "ISC"}': ["ISC"],
        "License: CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "Eclipse Public License - v 2.0": ["EPL-2.0"],
        "Driving licence: required. She studied at MIT or Zlib.": [],
    }
    matches_df = find_licenses(
        table(spark, enumerate(cases)), build_license_templates(spark)
    ).select("doc_id", "license")
    assert sorted(matches_df.collect()) == [
        (doc_id, name) for doc_id, names in enumerate(cases.values()) for name in names
    ]


def test_reads_full_license_texts_from_directory(spark, tmp_path):
    # The license text is synthetic.
    words = generate_words(Random(3), 3000, "east")
    (tmp_path / "Invented-1.0.txt").write_text("\n".join(words), encoding="utf-8")
    texts = [" ".join(words[200:]), " ".join(words[1500:]), "License: Invented-1.0"]
    matches_df = find_licenses(
        table(spark, enumerate(texts)), read_license_templates(spark, str(tmp_path))
    )
    assert sorted(matches_df.select("doc_id", "license").collect()) == [
        (0, "Invented-1.0"),
        (2, "Invented-1.0"),
    ]
