"""License detection rules, ordered from the strongest evidence to the weakest.

Each line is `label : keywords : pattern`. A pattern is a regular expression over lowercase words
separated by single spaces, so "Apache-2.0" is normalized to `apache 2 0`. It matches whole words
only, and every match contains all the keywords. Labels use SPDX identifiers where available.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: str
    pattern: str
    priority: int

    def __post_init__(self) -> None:
        if not any(map(str.isalnum, self.keywords)) or not 0 < self.priority <= 100:
            raise ValueError("A rule needs a keyword, and a priority from 1 to 100.")


_ABBREVIATIONS = {
    "<license>": "licen[sc]e",
    "<v>": "(?:version |ver |v ?)?",
    "<cc>": "creative commons (?:licen[sc]e )?attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<granted>": "(?:licen[sc]ed|released|distributed|available|published|provided)",
    "<spdx>": "spdx license identifier",
    "<gap>": "(?:[^ ]+ ){0,12}?",
}

_SPDX_TAGS = """
0bsd : spdx 0bsd : <spdx> 0bsd
afl-3.0 : spdx afl : <spdx> afl 3 0
agpl-3.0 : spdx agpl : <spdx> agpl 3 0(?: only| or later)?
apache-1.1 : spdx apache : <spdx> apache 1 1
apache-2.0 : spdx apache : <spdx> apache 2 0
artistic-2.0 : spdx artistic : <spdx> artistic 2 0
bsd-2-clause : spdx bsd : <spdx> bsd 2 clause
bsd-3-clause : spdx bsd : <spdx> bsd 3 clause
bsd-4-clause : spdx bsd : <spdx> bsd 4 clause
bsl-1.0 : spdx bsl : <spdx> bsl 1 0
busl-1.1 : spdx busl : <spdx> busl 1 1
cc-by-4.0 : spdx cc : <spdx> cc by 4 0
cc-by-sa-4.0 : spdx cc : <spdx> cc by sa 4 0
cc0-1.0 : spdx cc0 : <spdx> cc0 1 0
cddl-1.0 : spdx cddl : <spdx> cddl 1 0
epl-1.0 : spdx epl : <spdx> epl 1 0
epl-2.0 : spdx epl : <spdx> epl 2 0
eupl-1.2 : spdx eupl : <spdx> eupl 1 2
gfdl-1.3 : spdx gfdl : <spdx> gfdl 1 3(?: only| or later)?
gpl-2.0 : spdx gpl : <spdx> gpl 2 0(?: only| or later)?
gpl-3.0 : spdx gpl : <spdx> gpl 3 0(?: only| or later)?
isc : spdx isc : <spdx> isc
lgpl-2.1 : spdx lgpl : <spdx> lgpl 2 1(?: only| or later)?
lgpl-3.0 : spdx lgpl : <spdx> lgpl 3 0(?: only| or later)?
mit : spdx mit : <spdx> mit
mit-0 : spdx mit : <spdx> mit 0
mpl-2.0 : spdx mpl : <spdx> mpl 2 0
ms-pl : spdx pl : <spdx> ms pl
ncsa : spdx ncsa : <spdx> ncsa
odbl-1.0 : spdx odbl : <spdx> odbl 1 0
ofl-1.1 : spdx ofl : <spdx> ofl 1 1
postgresql : spdx postgresql : <spdx> postgresql
python-2.0 : spdx : <spdx> (?:python|psf) 2 0
unlicense : spdx unlicense : <spdx> unlicense
upl-1.0 : spdx upl : <spdx> upl 1 0
zlib : spdx zlib : <spdx> zlib
"""

_LICENSE_WORDING = """
agpl-3.0 : interacting remotely : all users interacting with it remotely through a computer network
apache-2.0 : compliance except : you may not use this file except in compliance with the <license>
apache-2.0 : apache foundation : licensed to the apache software foundation (?:asf )?under one or more
apache-2.0 : reproduction definitions : conditions for use reproduction and distribution 1 definitions
apache-1.1 : apache developed : includes software developed by the apache software foundation
artistic : semblance artistic : maintains some semblance of artistic control
beerware : beer return : you can buy me a beer in return
blueoak-1.0.0 : everyone permission : gives everyone as much permission to work with this software
bsd : redistribution binary : redistribution and use in source and binary forms
bsd-3-clause : neither endorse : neither the names? of <gap>may be used to endorse or promote
bsd-4-clause : advertising mentioning : all advertising materials mentioning features or use of this
bsl-1.0 : hereby organization : hereby granted free of charge to any person or organization obtaining
cc0-1.0 : waived copyright : has waived all copyright and related or neighbou?ring rights
epl : accompanying eclipse : accompanying program is provided under the terms of this eclipse public <license>
fsfap : copying royalty : copying and distribution of this file <gap>in any medium without royalty
gfdl : invariant sections : with no invariant sections no front cover texts
gpl : copyleft software : is a free copyleft <license> for software and other kinds of works
isc : fee hereby : distribute this software for any purpose with or without fee is hereby granted
json : evil good : the software shall be used for good not evil
mit : hereby obtaining : permission is hereby granted free of charge to any person obtaining a copy
mit : substantial portions : shall be included in all copies or substantial portions of the software
mpl-2.0 : mpl obtain : if a copy of the mpl was not distributed with this file you can obtain one
ofl-1.1 : font sold : neither the font software nor any of its individual components <gap>may be sold
openssl : openssl toolkit : developed by the openssl project for use in the openssl toolkit
postgresql : agreement fee : without fee and without a written agreement is hereby granted
unlicense : unencumbered : free and unencumbered software released into the public domain
zlib : misrepresented : the origin of this software must not be misrepresented
proprietary : reproduced part : no part of this (?:book|publication|work|document) may be reproduced
proprietary : strictly prohibited : unauthori[sz]ed (?:copying|reproduction|use) <gap>is strictly prohibited
"""

_LICENSE_URLS = """
agpl-3.0 : gnu agpl : gnu org licenses agpl(?: 3 0)?
apache-2.0 : apache licenses : apache org licenses license 2 0
apache-2.0 : opensource apache : opensource org licenses? apache 2 0
bsd-2-clause : opensource bsd : opensource org licenses? bsd 2 clause
bsd-3-clause : opensource bsd : opensource org licenses? bsd 3 clause
bsl-1.0 : boost org : boost org license 1 0
cc-by : creativecommons : creativecommons org licenses by
cc-by-sa : creativecommons sa : creativecommons org licenses by sa
cc-by-nd : creativecommons nd : creativecommons org licenses by nd
cc-by-nc : creativecommons nc : creativecommons org licenses by nc
cc-by-nc-sa : creativecommons nc sa : creativecommons org licenses by nc sa
cc-by-nc-nd : creativecommons nc nd : creativecommons org licenses by nc nd
cc0-1.0 : creativecommons zero : creativecommons org publicdomain zero
public-domain : creativecommons mark : creativecommons org publicdomain mark
epl-1.0 : eclipse v10 : eclipse org legal epl v10
epl-2.0 : eclipse epl : eclipse org legal epl (?:2 0|v20)
gfdl : gnu fdl : gnu org (?:licenses|copyleft) fdl
gpl : gnu gpl : gnu org (?:licenses|copyleft) gpl
gpl-2.0 : gnu gpl : gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 : gnu gpl : gnu org licenses gpl 3 0
lgpl : gnu lgpl : gnu org licenses (?:old licenses )?lgpl
mit : opensource mit : opensource org licenses? mit
mpl-2.0 : mozilla mpl : mozilla org (?:en us )?mpl 2 0
odbl-1.0 : opendatacommons odbl : opendatacommons org licenses odbl
odc-by-1.0 : opendatacommons : opendatacommons org licenses by
ofl-1.1 : sil ofl : scripts sil org ofl
pddl-1.0 : opendatacommons pddl : opendatacommons org licenses pddl
unlicense : unlicense org : unlicense org
"""

_NAMES_WITH_VERSIONS = """
afl-2.1 : academic free : academic free <license> <v>2 1
afl-3.0 : academic free : academic free <license> <v>3(?: 0)?
agpl-3.0 : affero : (?:gnu )?affero general public <license> <v>3(?: 0)?
agpl-3.0 : affero foundation : gnu affero general public <license> as published by <gap>foundation (?:either )?version 3
agpl-3.0 : agpl : agpl <v>3(?: 0)?
agpl-3.0 : agplv3 : agplv3
apache-1.0 : apache : apache (?:software )?<license> <v>1 0
apache-1.1 : apache : apache (?:software )?<license> <v>1 1
apache-2.0 : apache : apache (?:software )?<license> <v>2(?: 0)?
apache-2.0 : apache : apache <v>2(?: 0)? <license>d?
apache-2.0 : apache under : <granted> under (?:the )?apache <v>2(?: 0)?
apsl-2.0 : apple source : apple public source <license> <v>2(?: 0)?
artistic-1.0 : artistic : artistic <license> <v>1(?: 0)?
artistic-2.0 : artistic : artistic <license> <v>2(?: 0)?
bsd-2-clause : bsd clause : bsd (?:2|two) clause(?: <license>)?|(?:2|two) clause bsd(?: <license>)?
bsd-2-clause : bsd simplified : simplified bsd <license>
bsd-3-clause : bsd clause : bsd (?:3|three) clause(?: <license>)?|(?:3|three) clause bsd(?: <license>)?
bsd-3-clause : bsd : (?:new|modified|revised) bsd <license>
bsd-4-clause : bsd : bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <license>
0bsd : bsd zero : bsd zero clause|zero clause bsd
bsl-1.0 : boost software : boost software <license> <v>1 0
busl-1.1 : business source : business source <license> <v>1 1
cc-by-2.0 : cc : cc by 2 0
cc-by-2.5 : cc : cc by 2 5
cc-by-3.0 : cc : cc by 3 0
cc-by-4.0 : cc : cc by 4 0
cc-by-sa-2.0 : cc sa : cc by sa 2 0
cc-by-sa-2.5 : cc sa : cc by sa 2 5
cc-by-sa-3.0 : cc sa : cc by sa 3 0
cc-by-sa-4.0 : cc sa : cc by sa 4 0
cc-by-nd-3.0 : cc nd : cc by nd 3 0
cc-by-nd-4.0 : cc nd : cc by nd 4 0
cc-by-nc-2.0 : cc nc : cc by nc 2 0
cc-by-nc-3.0 : cc nc : cc by nc 3 0
cc-by-nc-4.0 : cc nc : cc by nc 4 0
cc-by-nc-sa-3.0 : cc nc sa : cc by nc sa 3 0
cc-by-nc-sa-4.0 : cc nc sa : cc by nc sa 4 0
cc-by-nc-nd-3.0 : cc nc nd : cc by nc nd 3 0
cc-by-nc-nd-4.0 : cc nc nd : cc by nc nd 4 0
cc-by-3.0 : commons attribution : <cc> <v>3 0
cc-by-4.0 : commons attribution : <cc> <v>4 0
cc-by-sa-3.0 : commons attribution : <cc> <sa> (?:<license> )?<v>3 0
cc-by-sa-4.0 : commons attribution : <cc> <sa> (?:<license> )?<v>4 0
cc-by-nd-4.0 : commons attribution : <cc> <nd> <v>4 0
cc-by-nc-3.0 : commons attribution : <cc> <nc> <v>3 0
cc-by-nc-4.0 : commons attribution : <cc> <nc> <v>4 0
cc-by-nc-sa-3.0 : commons attribution : <cc> <nc> <sa> <v>3 0
cc-by-nc-sa-4.0 : commons attribution : <cc> <nc> <sa> <v>4 0
cc-by-nc-nd-3.0 : commons attribution : <cc> <nc> <nd> <v>3 0
cc-by-nc-nd-4.0 : commons attribution : <cc> <nc> <nd> <v>4 0
cc0-1.0 : cc0 : cc0 <v>1 0(?: universal)?
cddl-1.0 : development distribution : common development and distribution <license> (?:cddl )?<v>1 0
cddl-1.1 : cddl : cddl <v>1 1
cdla-permissive-2.0 : permissive : (?:cdla|community data <license> agreement) permissive <v>2 0
cdla-sharing-1.0 : sharing : (?:cdla|community data <license> agreement) sharing <v>1 0
cecill-2.1 : cecill : cecill (?:<license> )?<v>2 1
cpl-1.0 : common public : common public <license> <v>1 0
ecl-2.0 : educational community : educational community <license> <v>2 0
elastic-2.0 : elastic : elastic <license> <v>2(?: 0)?
epl-1.0 : eclipse : eclipse public <license> <v>1 0
epl-2.0 : eclipse : eclipse public <license> <v>2 0
eupl-1.1 : eupl : eupl <v>1 1
eupl-1.2 : eupl : eupl <v>1 2
gfdl-1.2 : gnu documentation : gnu free documentation <license> <v>1 2
gfdl-1.3 : gnu documentation : gnu free documentation <license> <v>1 3
gpl-1.0 : gnu general : gnu general public <license> <v>1(?: 0)?
gpl-2.0 : gnu general : gnu general public <license> (?:gpl )?<v>2(?: 0)?
gpl-3.0 : gnu general : gnu general public <license> (?:gpl )?<v>3(?: 0)?
gpl-2.0 : gnu foundation : gnu general public <license> as published by <gap>foundation (?:either )?version 2
gpl-3.0 : gnu foundation : gnu general public <license> as published by <gap>foundation (?:either )?version 3
gpl-2.0 : gnu version : version 2 of the gnu (?:general public <license>|gpl)
gpl-3.0 : gnu version : version 3 of the gnu (?:general public <license>|gpl)
gpl-2.0 : gpl : (?:gnu )?gpl <v>2(?: 0)?
gpl-3.0 : gpl : (?:gnu )?gpl <v>3(?: 0)?
gpl-2.0 : gplv2 : gplv2
gpl-3.0 : gplv3 : gplv3
lgpl-2.0 : library general : (?:gnu )?library general public <license> <v>2(?: 0)?
lgpl-2.1 : lesser : (?:gnu )?lesser general public <license> <v>2 1
lgpl-3.0 : lesser : (?:gnu )?lesser general public <license> <v>3(?: 0)?
lgpl-2.1 : lesser foundation : gnu lesser general public <license> as published by <gap>foundation (?:either )?version 2 1
lgpl-3.0 : lesser foundation : gnu lesser general public <license> as published by <gap>foundation (?:either )?version 3
lgpl-2.1 : lgpl : lgpl <v>2 1
lgpl-3.0 : lgpl : lgpl <v>3(?: 0)?
lgpl-2.1 : lgplv2 : lgplv2 1
lgpl-3.0 : lgplv3 : lgplv3
lppl-1.3c : latex project : latex project public <license> (?:either )?<v>1 3c?
mpl-1.1 : mozilla : mozilla public <license> <v>1 1
mpl-2.0 : mozilla : mozilla public <license> <v>2(?: 0)?
mpl-2.0 : mpl : mpl <v>2(?: 0)?
mulanpsl-2.0 : mulan : mulan (?:psl|permissive software <license>) <v>2
odbl-1.0 : open database : open database <license> (?:odbl )?<v>1 0
ofl-1.1 : open font : (?:sil )?open font <license> <v>1 1
ogl-uk-3.0 : open government : open government <license> <v>3(?: 0)?
osl-3.0 : open software : open software <license> <v>3 0
php-3.01 : php : php <license> <v>3 01|version 3 01 of the php <license>
python-2.0 : python foundation : python software foundation <license> <v>2
sspl-1.0 : server side : server side public <license> <v>1
upl-1.0 : universal permissive : universal permissive <license> (?:upl )?<v>1 0
zpl-2.1 : zope : zope public <license> (?:zpl )?<v>2 1
"""

# Every match of these four phrases is counted, even when another detection suppresses it.
_BASE_PHRASES = """
gpl : gnu license : gnu general public license
apache : apache license : apache license
cc-by : cc by : cc by
mit : license mit : mit license
"""

_NAMES = """
afl : academic free : academic free <license>
agpl : affero : (?:gnu )?affero (?:general public <license>|gpl)
agpl : agpl : (?:gnu )?agpl
apache : apache : apache (?:software <license>|licence|licen[sc]ed|lizenz)|licen(?:ce|cia) apache
artistic : perl itself : under the same terms as perl itself
artistic : artistic under : under the (?:terms of the )?(?:perl )?artistic <license>
beerware : beer ware : beer ware <license>
bsd : bsd : bsd (?:style )?(?:<license>d?|lizenz)|licen(?:ce|cia) bsd
bsl-1.0 : boost software : boost software <license>
busl : business source : business source <license>
cc-by-sa : cc sa : cc by sa
cc-by-nd : cc nd : cc by nd
cc-by-nc : cc nc : cc by nc
cc-by-nc-sa : cc nc sa : cc by nc sa
cc-by-nc-nd : cc nc nd : cc by nc nd
cc-by : commons attribution : <cc>
cc-by-sa : commons attribution : <cc> <sa>
cc-by-nd : commons attribution : <cc> <nd>
cc-by-nc : commons attribution : <cc> <nc>
cc-by-nc-sa : commons attribution : <cc> <nc> <sa>
cc-by-nc-nd : commons attribution : <cc> <nc> <nd>
cc-by : commons creative : creative commons (?:namensnennung|paternité|atribución|reconocimiento)
cc-by-sa : namensnennung weitergabe : (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc : namensnennung : (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa : attribution partage : (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc : attribution commerciale : (?:creative commons )?attribution pas d utilisation commerciale
cc-by-sa : atribución : (?:creative commons )?atribución compartir ?igual
cc-by-nc : atribución : (?:creative commons )?atribución no ?comercial
cc0-1.0 : cc0 : cc0
cc0-1.0 : commons zero : creative commons zero
cddl : development distribution : common development and distribution <license>
cecill : cecill : <license> cecill|cecill (?:[bc] )?<license>
commons-clause : commons clause : commons clause (?:<license> )?(?:condition|restriction)
epl : eclipse : eclipse public <license>
eupl : european union : european union public <license>
gfdl : documentation free : (?:gnu )?free documentation <license>
gfdl : gfdl : gfdl
gpl : general public : (?:gnu )?general public <license>
gpl : gpl : gnu gpl|gpl (?:<license>d?|lizenz)|licen(?:ce|cia) gpl|under the gpl
gpl : gnu publique : licence publique générale gnu
gpl : gnu pública : licencia pública general (?:de )?gnu
isc : isc : isc <license>
lgpl : general public : (?:gnu )?(?:lesser|library) (?:gnu )?general public <license>
lgpl : lgpl : (?:gnu )?lgpl
lppl : latex project : latex project public <license>
mit : licence mit : mit licence|licence mit
mit : licencia mit : licencia mit
mit : lizenz mit : unter der mit lizenz
mit : under mit : <granted> under (?:the )?mit
mit : expat : expat <license>
mit-0 : attribution mit : mit no attribution(?: <license>)?
mpl : mozilla : mozilla public <license>
ms-pl : microsoft public : microsoft public <license>
ms-rl : microsoft reciprocal : microsoft reciprocal <license>
ncsa : ncsa : (?:university of illinois )?ncsa open source <license>
odbl : open database : open database <license>
odc-by : commons attribution : open data commons attribution <license>
ofl : open font : (?:sil )?open font <license>
ogl : open government : open government <license>
openrail : openrail : (?:creativeml |bigscience |bigcode )?openrail(?: m)?
pddl : dedication domain : public domain dedication and <license>
polyform-noncommercial : polyform : polyform <nc>(?: <license>)?
postgresql : postgresql : postgresql <license>
python : python foundation : python software foundation <license>
sspl : server side : server side public <license>
unlicense : unlicense : the unlicense
w3c : w3c : w3c (?:software|document) (?:notice and |and document )?<license>
wtfpl : wtfpl : wtfpl
x11 : x11 : (?:mit )?x11 <license>
zlib : zlib : zlib (?:libpng )?<license>
"""

_STATEMENTS = """
proprietary : rights reserved : all rights reserved
proprietary : rechte vorbehalten : alle rechte vorbehalten
proprietary : droits : tous droits r(?:é|É|e)serv(?:é|É|e)s
proprietary : derechos reservados : todos los derechos reservados
proprietary : diritti riservati : tutti i diritti (?:sono )?riservati
proprietary : direitos reservados : todos os direitos reservados
proprietary : rechten voorbehouden : alle rechten voorbehouden
proprietary : proprietary confidential : proprietary and confidential|confidential and proprietary
proprietary : end agreement : end user <license> agreement
non-commercial : only : for (?:personal (?:and )?)?<nc> (?:use|purposes) only
no-ai-training : used : (?:may|must|shall) not be used (?:to train|for training) (?:ai|machine learning)
public-domain : public domain : (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain : gemeinfrei : ist gemeinfrei
public-domain : domaine public : dans le domaine public
public-domain : known restrictions : no known copyright restrictions
creative-commons : creative commons : creative commons (?:<license>|lizenz)|licen(?:ce|cia) creative commons
creative-commons : some reserved : some rights reserved
"""


def _rules(table: str, priority: int) -> tuple[Rule, ...]:
    for abbreviation, pattern in _ABBREVIATIONS.items():
        table = table.replace(abbreviation, pattern)
    return tuple(
        Rule(*line.split(" : "), priority) for line in table.strip().splitlines()
    )


BASE_RULES = _rules(_BASE_PHRASES, 60)

RULES = (
    *_rules(_SPDX_TAGS, 100),
    *_rules(_LICENSE_WORDING, 90),
    *_rules(_LICENSE_URLS, 85),
    *_rules(_NAMES_WITH_VERSIONS, 80),
    *BASE_RULES,
    *_rules(_NAMES, 60),
    *_rules(_STATEMENTS, 30),
)
