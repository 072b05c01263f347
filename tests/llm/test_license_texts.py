"""Test detection of full license texts as projects ship them. Copyright holders are fictional."""

from macrofeeds.llm.license_texts import LICENSE_TEXTS
from macrofeeds.llm.licenses import license_report
from tests.llm.support import documents, stored
from tests.llm.test_licenses import ISC

MIT = """Copyright (c) 2020 Example Works

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so{}.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ATTRIBUTION_CLAUSE = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software"""

BSD = """Copyright (c) 2020, Example Works

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by Example Works."""
ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""

ZLIB = """(C) 2020 Example Works

This software is provided 'as-is', without any express or implied
warranty.  In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software. If you use this software
   in a product, an acknowledgment in the product documentation would be
   appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

SHIPPED = {
    "mit": MIT.format(ATTRIBUTION_CLAUSE),
    "mit-0": MIT.format(""),
    "bsd-2-clause": BSD.format(""),
    "bsd-3-clause": BSD.format(f"3. {ENDORSEMENT_CLAUSE}"),
    "bsd-4-clause": BSD.format(f"3. {ADVERTISING_CLAUSE}\n4. {ENDORSEMENT_CLAUSE}"),
    "isc": ISC,
    "0bsd": ISC.partition(", provided that")[0] + ISC.partition("copies")[2],
    "zlib": ZLIB,
}


def test_only_unmodified_licenses_get_their_own_full_text_label(spark, tmp_path):
    assert SHIPPED.keys() == LICENSE_TEXTS.keys()
    cases = []
    for name, text in SHIPPED.items():
        commented = "int x;\r\n/* " + text.replace("\n", "\r\n * ") + " */"
        cases += [(variant, [f"{name}-full-text"]) for variant in (text, commented)]
        reworded = text.lower().replace("in no event", "in any event")
        cases += [(variant, []) for variant in (reworded, text[:-20])]
    docs = documents(spark, enumerate(text for text, _ in cases))
    report = license_report(spark, stored(tmp_path, documents=docs)).orderBy("doc_id")
    doc_labels = [row.labels.split(",") for row in report.collect()]
    actual = [
        [label for label in labels if label.endswith("-full-text")]
        for labels in doc_labels
    ]
    assert actual == [labels for _, labels in cases]
