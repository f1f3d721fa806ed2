"""The licence scan on the notices that files really have."""

from __future__ import annotations

import math
from collections import Counter

from ordersight.llm import license_notices, licenses

GPL = """#!/usr/bin/env python
# Copyright (C) 2020 Someone
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
import os
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int x;
"""


def test_usual_notices(spark):
    notices = {
        "gpl.py": (GPL, "GPL-3.0"), "gpl2.py": (GPL.replace("version 3", "version 2"), "GPL-2.0"), "mpl.c": (MPL, "MPL-2.0"),
        "spdx.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), "later.c": ("// SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        "lesser.txt": ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        "affero.txt": ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        "not.txt": ("This is not released under the MIT License.", None), "old.txt": ("Licensed under CC BY 3.0.", None),
        "but.txt": ("Released under the MIT License, not under the GNU General Public License, version 3.", "MIT"),
        "prose.txt": ("The university may license its software to any person who asks for a copy.", None),
        "bsd2/LICENSE": ("Copyright (c) 2020, Someone\n\n" + license_notices.BSD + "\n\n" + license_notices.BSD_END, "BSD-2-Clause"),
        "bsd3/LICENSE": (license_notices.BSD + "\n" + license_notices.BSD_NAMES + "\n\n" + license_notices.BSD_END, "BSD-3-Clause"),
        "mit/LICENSE": ("MIT License\n\nCopyright (c) 2020 Someone\n\n" + license_notices.MIT + "\n\n" + license_notices.MIT_END, "MIT"),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in notices.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.find_licenses(files).collect()} == {path: name for path, (_, name) in notices.items()}


def test_likeness_is_the_cosine(spark):
    templates = [("A", "red green green blue"), ("B", "red yellow"), ("C", "black white")]
    text = "Green red GREEN stone"
    rarity = {w: math.log(4 / (1 + sum(w in t.split() for _, t in templates))) + 1 for _, t in templates for w in t.split()}

    def vector(words):
        return {w: n * rarity.get(w, max(rarity.values())) for w, n in Counter(words.lower().split()).items()}

    def cosine(a, b):
        return sum(x * b.get(w, 0) for w, x in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    best = max((cosine(vector(text), vector(t)), name) for name, t in templates)
    found = licenses.find_licenses(spark.createDataFrame([("x", text)], "path string, text string"), templates, 0.5, notice="").first()
    assert found.license == best[1] and abs(found.likeness - best[0]) < 1e-6
