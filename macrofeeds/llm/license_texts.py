"""Full texts of short public licenses, written in the markup defined in `templates`.

A document matches only if no clause was added, removed or reworded outside the marked regions.
License titles and copyright lines are not included in these texts.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12> to deal in
the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so
"""
_MIT_CONDITION = """
subject to the following conditions: The above copyright notice and this permission notice
[(including the next paragraph)] shall be included in all copies or substantial portions of the
Software.
"""
_MIT_DISCLAIMER = """
The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
{noninfringement|non-infringement}. In no event shall <holder:10> be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software.
"""

_BSD_GRANT = """
Redistribution and use [of <work:6>] in source and binary forms, with or without modification,
{are|is} permitted provided that the following conditions are met:
[1.|a)] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
[2.|b)] Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ADVERTISING = """
[3.|c)] All advertising materials mentioning features or use of this software must display the
following {acknowledgement|acknowledgment}: This product includes software developed by <holder:16>
"""
_BSD_ENDORSEMENT = """
[3.|4.|c)|d)] {Neither the {name|names} of <holder:12> nor the names of {its|their} contributors may
| The {name|names} of <holder:12> may not} be used to endorse or promote products derived from this
software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided [by <holder:12>] "as is" and any {express|expressed} or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for
a particular purpose are disclaimed. In no event shall <holder:12> be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
procurement of substitute goods or services; loss of use, data, or profits; or business
interruption) however caused and on any theory of liability, whether in contract, strict liability,
or tort (including negligence or otherwise) arising in any way out of the use of this software, even
if advised of the possibility of such damage.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without
fee is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
The software is provided "as is" and <holder:8> {disclaims|disclaim} all warranties with regard to
this software including all implied warranties of merchantability and fitness. In no event shall
<holder:8> be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence
or other tortious action, arising out of or in connection with the use or performance of this
software.
"""

_ZLIB = """
This software is provided "as-is", without any express or implied warranty. In no event will
<holder:8> be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
[1.] The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an {acknowledgment|acknowledgement} in the
product documentation would be appreciated but is not required.
[2.] Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
[3.] This notice may not be removed or altered from any source distribution.
"""

LICENSE_TEXTS = {
    "mit": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "mit-0": _MIT_GRANT + _MIT_DISCLAIMER,
    "bsd-2-clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "bsd-4-clause": _BSD_GRANT + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "isc": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0bsd": _ISC_GRANT + _ISC_DISCLAIMER,
    "zlib": _ZLIB,
}
