"""Licences in whole, wrapped licence texts and in sentences that name several."""

import pytest

from landlens.llm import licences

AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED.\n'
MIT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

""" + AS_IS
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

""" + AS_IS
BSD_2 = """Copyright (c) 2020, Some Author. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
BSD_3 = BSD_2 + """3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software.
"""
BSD_END = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\nAND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.\n'
GNU = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
#
# See the GNU General Public License for more details.
"""
MPL = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file, ask."


@pytest.mark.parametrize("text, expected", [
    (MIT, ["MIT"]),
    (MIT.replace("\n", "\r\n"), ["MIT"]),
    (ISC, ["ISC"]),
    (BSD_2 + BSD_END, ["BSD-2-Clause"]),
    (BSD_3 + BSD_END, ["BSD-3-Clause"]),
    (GNU.format("", "2"), ["GPL-2.0"]),
    (GNU.format("", "3"), ["GPL-3.0"]),
    (GNU.format("", "3").replace("\n#", ""), ["GPL-3.0"]),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1"]),
    (GNU.format("Affero ", "3"), ["AGPL-3.0"]),
    (MPL, ["MPL-2.0"]),
    (MIT + "\n" + BSD_3 + BSD_END, ["BSD-3-Clause", "MIT"]),
    ("Licensed under the Apache License, Version 2.0\n(the \"License\"); you may not use this file.", ["Apache-2.0"]),
    ("It is dual-licensed under the MIT license and the Apache License 2.0.", ["Apache-2.0", "MIT"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"]),
    ("Licensed under a Creative Commons Attribution-NoDerivatives 4.0 licence.", ["CC-BY-ND"]),
    ("The photos are licensed under CC BY 4.0 unless a caption says otherwise.", ["CC-BY"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("A talk at MIT compared the GPL 3 with the Apache License 2.0.", []),
    ("Some Author\nAll rights reserved\nPage 3", ["proprietary"]),
    ("Copyright Some Author. All rights reserved.\n\nLicensed under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("Copyright Some Author. All rights reserved.\n\n" + GNU.format("", "3"), ["GPL-3.0"]),
])
def test_whole_texts_and_names(spark, text, expected):
    row = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["licences"] == expected
