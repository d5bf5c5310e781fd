import random
import re
import textwrap
from itertools import pairwise

import numpy as np
import pytest

from evenhand.llm import queries
from evenhand.llm.license_scan import fit_license_model, scan_licenses
from evenhand.llm.license_templates import PASSAGES
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)

# Synthetic examples whose wording does not appear in any template.
HELD_OUT_EXAMPLES = {
    "Our toolkit is provided under the MIT licence, see the notes.": "MIT",
    "// This module is covered by the Apache License,\n// Version 2.0, like the rest.": "Apache",
    "Everything here falls under the GNU General Public License, version 2 or later.": "GPL",
    "The library comes under the GNU Lesser General Public License.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Source is offered under the Mozilla Public License 2.0.": "MPL",
    "Sources are shared under the 3-clause BSD License.": "BSD",
    "Photos shared under CC BY-SA 4.0.": "CC-BY-SA",
    "Text shared under CC BY-NC 4.0 only.": "CC-BY-NC",
    "Figures shared under CC BY 4.0.": "CC-BY",
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "The plug-in comes under the Eclipse Public License.": None,
    "A fishing licence is available at the harbour office.": None,
    "She was released from hospital under the care of her sister.": None,
    "This work is the best of all the versions in the public library.": None,
    "The general opinion is that the software is free of faults.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit the license model on the templates only, using an empty corpus."""
    return fit_license_model(documents(spark, []))


def test_classifies_held_out_examples(spark, model):
    scanned = scan_licenses(documents(spark, enumerate(HELD_OUT_EXAMPLES)), model)
    assert {
        row.text: row.notices[0].family if row.notices else None
        for row in scanned.collect()
    } == HELD_OUT_EXAMPLES
    assert not any(
        keyword in get_query_plan(scanned)
        for keyword in ("Python", "UDF", "hashpartitioning")
    )


def test_prediction_is_confirmed_only_by_template_match(spark, model):
    text = "Intro.\n\nReleased under the MIT License.\nGNU Affero license, we think.\nLicensed under\nthe ISC License."
    row = scan_licenses(documents(spark, [(1, text)]), model).first()
    assert [
        (notice.paragraph, notice.family, notice.confirmed) for notice in row.notices
    ] == [
        (1, "MIT", True),
        (2, "AGPL", False),
        (3, "ISC", True),
    ]
    assert row.licenses == ["ISC", "MIT"]


def test_reports_all_notices_in_paragraph_without_extras_from_line_wrapping(
    spark, model
):
    def make_spdx_header(*names):
        return "\n".join(f"// SPDX-License-Identifier: {name}" for name in names)

    # Synthetic license headers.
    expected = {
        make_spdx_header("MIT", "Apache-2.0"): ["Apache", "MIT"],
        make_spdx_header("MIT", "ISC", "EPL-2.0", "MPL-2.0", "BSD-3-Clause", "MIT"): [
            "BSD",
            "ISC",
            "MIT",
            "MPL",
        ],
        make_spdx_header("GPL-3.0-or-later", "LGPL-2.1-or-later"): ["GPL", "LGPL"],
        "Released under the\nMIT License. The parser is licensed under\nthe ISC License.": [
            "ISC",
            "MIT",
        ],
        "The code is released under the MIT License and the photos are available under CC BY-SA 3.0": [
            "CC-BY-SA",
            "MIT",
        ],
    }
    for family in ("GPL", "LGPL", "AGPL", "Apache", "MPL"):
        expected |= {
            textwrap.fill(PASSAGES[family][0], width): [family]
            for width in range(20, 200, 3)
        }
    rows = scan_licenses(documents(spark, enumerate(expected)), model).collect()
    assert {row.text: row.licenses for row in rows} == expected
    assert all(
        sorted(notice.family for notice in row.notices) == row.licenses for row in rows
    )


def test_handles_creative_commons_variants_spdx_expressions_negations_and_adjectives(
    spark, model
):
    families = {
        "": "",
        "-ShareAlike": "-SA",
        "-NoDerivatives": "-ND",
        "-NonCommercial": "-NC",
    }
    families |= {
        "-NonCommercial-ShareAlike": "-NC",
        "-NonCommercial-NoDerivatives": "-NC",
    }
    expected = {
        f"This work is licensed under a Creative Commons Attribution{conditions} {version} License.": [
            f"CC-BY{code}"
        ]
        for conditions, code in families.items()
        for version in ("4.0 International", "3.0 Unported", "2.5 Generic")
    }
    expected |= {
        "SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only": ["Apache", "GPL"],
        "# SPDX-License-Identifier: (MIT OR BSD-2-Clause) AND LGPL-3.0-only": [
            "BSD",
            "LGPL",
            "MIT",
        ],
        "This project is not licensed under the MIT License.": [],
        "It isn't GPL-licensed but released under the ISC License.": ["ISC"],
        "This code is MIT licensed.": ["MIT"],
    }
    rows = scan_licenses(documents(spark, enumerate(expected)), model).collect()
    assert {row.text: row.licenses for row in rows} == expected


def test_spark_scores_match_numpy_softmax(spark, model):
    for row in scan_licenses(
        documents(spark, enumerate(HELD_OUT_EXAMPLES)), model
    ).collect():
        tokens = re.findall("[a-z0-9]+", row.text.lower().replace("licence", "license"))
        features = np.isin(
            model.vocabulary, [*tokens, *map(" ".join, pairwise(tokens))]
        )
        logits = (
            features @ np.array(model.weights) + model.intercepts
        ) / model.temperature
        logits[0] += model.unknown_bias
        probs = np.exp(logits) / np.exp(logits).sum()
        best = logits.argmax()
        expected = (
            [(model.families[best], pytest.approx(probs[best]))]
            if best and probs[best] >= 0.5
            else []
        )
        assert [
            (notice.family, notice.probability) for notice in row.notices[:1]
        ] == expected


def test_handles_long_texts_edge_cases_and_conflicting_columns(spark, model):
    long_text = random_text(random.Random(1), 150_000)
    notice = "Released under the MIT License."
    rows = [
        (None, notice),
        (1, None),
        (1, None),
        (2, ""),
        (3, f"{long_text} {notice}"),
        (4, "Yes.\n" * 20_000 + notice),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "notices", "words"), model
    ).orderBy("doc_id")
    assert [row.licenses for row in scanned.drop("text").collect()] == [
        ["MIT"],
        [],
        [],
        [],
        ["MIT"],
        ["MIT"],
    ]
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_identify_licenses_returns_exactly_the_declared_licenses(spark, data_root):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    markers["proprietary"] = "All rights reserved"
    folder = data_root / "sf0.01"
    expected = {
        row["doc_id"]: [
            family for family, marker in markers.items() if marker in row["text"]
        ]
        for row in read_parquet_rows(folder)
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.identify_licenses(spark, str(folder)).collect()
    } == expected
