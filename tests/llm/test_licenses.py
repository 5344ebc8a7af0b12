import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import array, lower

from gapwise.llm import licenses
from gapwise.llm.license_templates import PROPRIETARY, TEMPLATES
from gapwise.llm.licenses import scan_licenses, build_template_table
from tests.compare import get_physical_plan, values
from tests.llm.made_up import prose, with_conflicting_columns

FILES_SCHEMA = "repository string, path string, text string"
LICENSE_TEXTS = dict(reversed(TEMPLATES))


def make_source_with_header(text):
    return (
        textwrap.indent(textwrap.fill(text, 70), "# ")
        + "\n\nimport os\nprint(os.name)\n"
    )


def test_licenses_are_detected_and_inherited_from_nearest_directory(spark, capsys):
    # Repositories and copyright holders are fictional.
    bsd = f"Copyright (c) 2020 Nobody.\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}"
    late_notice = f"{prose(1, 20_000)} Licensed under CC BY-NC 4.0. {prose(2)}"
    cases = [
        (
            "a",
            "LICENSE",
            f"Copyright 2021 Nobody\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            None,
        ),
        ("a", "src/deep/x.py", "x = 1", "MIT", "LICENSE"),
        ("a", "src/deep/x.py", "x = 1", "MIT", "LICENSE"),
        (
            "a",
            "src/own.py",
            make_source_with_header(LICENSE_TEXTS["Apache-2.0"]),
            "Apache-2.0",
            None,
        ),
        (
            "a",
            "src/tag.c",
            "// SPDX-License-Identifier: LGPL-2.1\nint x;",
            "LGPL-2.1",
            None,
        ),
        ("a", "vendor/COPYING.txt", bsd, "BSD-3-Clause", None),
        ("a", "vendor/lib/y.c", None, "BSD-3-Clause", "vendor/COPYING.txt"),
        ("a", "./vendor//z.c", "", "BSD-3-Clause", "vendor/COPYING.txt"),
        ("a", "vendor2/y.c", "", "MIT", "LICENSE"),
        ("a", "odd/LICENSE", "Ask us about a license.", "MIT", "LICENSE"),
        ("a", None, "", "MIT", "LICENSE"),
        ("b", "src/x.py", "He lost his driving licence under the bridge.", None, None),
        ("b", "essay.txt", late_notice, "CC-BY-NC-4.0", None),
        ("b", "memo.txt", "Notes.\nAll rights reserved.", PROPRIETARY, None),
        ("c", "LICENSE-B", "Released under the MIT Licence.", "MIT", None),
        ("c", "LICENSE-A", "Released under the ISC License.", "ISC", None),
        ("c", "tie.py", "", "ISC", "LICENSE-A"),
        (None, "LICENSE", LICENSE_TEXTS["BSD-2-Clause"], "BSD-2-Clause", None),
        (None, "x.py", "", None, None),
    ]
    files = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], FILES_SCHEMA)
    )
    scanned = scan_licenses(files, build_template_table(spark))
    actual = values(scanned, "repository", "path", "license", "inherited_from")
    assert Counter(actual) == Counter((*case[:2], *case[3:]) for case in cases)
    assert not any("Python" in name for name in get_physical_plan(scanned, capsys)[0])


def test_detects_name_only_license_notices(spark):
    # The files and the custom license are synthetic.
    custom_license = ("House", "Copy freely among friends and neighbours")
    full_name = "Creative Commons Attribution-NonCommercial 4.0 International"
    cases = [
        ("a", "LICENSE", f"Legal Code\n\nCC0 1.0 Universal\n\n{prose(1)}", "CC0-1.0"),
        ("a", "src/x.py", "x = 1", "CC0-1.0"),
        ("a", "tag.txt", f"{prose(2)}\nCC-BY-NC-4.0", "CC-BY-NC-4.0"),
        ("b", "short.txt", "CC-BY-SA 4.0", "CC-BY-SA-4.0"),
        ("b", "full.txt", full_name, "CC-BY-NC-4.0"),
        ("b", "own.txt", f"{prose(3)}\n{custom_license[1]}", "House"),
    ]
    files = spark.createDataFrame([case[:3] for case in cases], FILES_SCHEMA)
    scanned = scan_licenses(
        files, build_template_table(spark, [*TEMPLATES, custom_license])
    )
    assert dict(values(scanned, "path", "license")) == {
        case[1]: case[3] for case in cases
    }


@pytest.mark.parametrize("min_similarity", [0.3, 0.7])
def test_keyword_prefilter_matches_exhaustive_scoring(
    spark, monkeypatch, min_similarity
):
    # Generate synthetic notices from random template fragments.
    rng, rows = random.Random(5), []
    for i in range(1_500):
        words = re.findall(r"\w+(?:\.\d)?", rng.choice(TEMPLATES)[1])
        fragment = [
            word for word in words[rng.randrange(len(words)) :] if rng.random() < 0.9
        ]
        rows.append((None, str(i), " ".join(fragment)))
    scan_args = (
        spark.createDataFrame(rows, FILES_SCHEMA),
        build_template_table(spark),
        min_similarity,
    )

    def collect_matches():
        return values(
            scan_licenses(*scan_args).dropna(subset="license"), "path", "license"
        )

    prefiltered_matches = collect_matches()
    monkeypatch.setattr(licenses, "_passages", lambda *_: array(lower("text")))
    assert len(prefiltered_matches) > 300 and prefiltered_matches == collect_matches()


def test_similarity_matches_reference_tfidf_cosine(spark):
    templates = [
        ("A", "you may copy this under license a"),
        ("B", "license b lets you copy copy"),
    ]
    notice = "you may copy copy this file under license a"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(3 / (1 + max(doc_freq[term], 1))))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    cosine = sum(
        weight * vectorize(templates[0][1])[term]
        for term, weight in vectorize(notice).items()
    )
    files = spark.createDataFrame([("r", "f", notice)], FILES_SCHEMA)
    scanned = scan_licenses(
        files, build_template_table(spark, templates), min_similarity=0.1
    )
    assert values(scanned, "license", "similarity") == [("A", pytest.approx(cosine))]


def test_handles_empty_file_and_template_tables(spark):
    files = spark.createDataFrame(
        [("r", "LICENSE", LICENSE_TEXTS["MIT"])], FILES_SCHEMA
    )
    assert values(scan_licenses(files, build_template_table(spark, [])), "license") == [
        None
    ]
    assert scan_licenses(files.limit(0), build_template_table(spark)).count() == 0
