"""License detection rules, in descending order of priority.

Each table row has a label, comma-separated keywords (a match must contain at least one), and a
regular expression. Patterns run against normalized text: lowercase words separated by single
spaces, with punctuation treated as whitespace. Except in base rules, ``license`` also matches
``licence`` and ``~`` expands to an optional "version" or "v" before a number. The label ``-`` marks
a negation rule, which only suppresses the lower-priority matches it contains.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. Matches of a ``base`` rule are reported even when suppressed."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


_NEGATIONS = r"""
-  not      not (?:licensed|released|distributed|available|covered) (?:under|by) (?:the |an? )?(?:gnu )?(?:mit|apache|bsd|[al]?gpl|general public|creative commons)(?: license)?
-  longer   no longer (?:licensed|released|distributed|available) under (?:the )?(?:gnu )?(?:mit|apache|bsd|[al]?gpl|general public)(?: license)?
-  domain   not (?:yet )?(?:in|part of) the public domain
-  domain   (?:information|facts|knowledge) (?:is |was |already )?in the public domain
"""

_SPDX_TAGS = r"""
mit-0         spdx  spdx license identifier mit 0
mit           spdx  spdx license identifier mit
apache-2      spdx  spdx license identifier apache 2 0
apache-1      spdx  spdx license identifier apache 1 [01]
agpl-3        spdx  spdx license identifier agpl 3 0(?: only| or later)?
lgpl-3        spdx  spdx license identifier lgpl 3 0(?: only| or later)?
lgpl-2        spdx  spdx license identifier lgpl 2 [01](?: only| or later)?
gpl-3         spdx  spdx license identifier gpl 3 0(?: only| or later)?
gpl-2         spdx  spdx license identifier gpl 2 0(?: only| or later)?
gfdl          spdx  spdx license identifier gfdl 1 [123]
bsd-4-clause  spdx  spdx license identifier bsd 4 clause
bsd-3-clause  spdx  spdx license identifier bsd 3 clause
bsd-2-clause  spdx  spdx license identifier bsd 2 clause
0bsd          spdx  spdx license identifier 0bsd
isc           spdx  spdx license identifier isc
mpl-2         spdx  spdx license identifier mpl 2 0
epl-2         spdx  spdx license identifier epl 2 0
epl-1         spdx  spdx license identifier epl 1 0
boost         spdx  spdx license identifier bsl 1 0
zlib          spdx  spdx license identifier zlib
unlicense     spdx  spdx license identifier unlicense
cc0           spdx  spdx license identifier cc0 1 0
python        spdx  spdx license identifier (?:psf|python) 2 0
artistic-2    spdx  spdx license identifier artistic 2 0
postgresql    spdx  spdx license identifier postgresql
ncsa          spdx  spdx license identifier ncsa
"""

_LICENSE_TEXTS = r"""
boost         organization    permission is hereby granted free of charge to any person or organization obtaining a copy
ofl           font            permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode       unicode         permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
mit           hereby          permission is hereby granted free of charge to any person obtaining a copy
mit           substantial     this permission notice shall be included in all copies or substantial portions of the software
isc           fee             permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee
postgresql    agreement       for any purpose without fee and without a written agreement is hereby granted
hpnd          fee             and its documentation for any purpose and without fee is hereby granted
x11           consortium      the name of the x consortium shall not be used in advertising
bsd-4-clause  advertising     all advertising materials mentioning features or use of this software must display
bsd-3-clause  endorse         may be used to endorse or promote products derived from this software without specific prior written permission
bsd           redistribution  redistribution and use in source and binary forms with or without modification are permitted
apache-2      january         apache license version 2 0 january 2004
apache-2      asf             licensed to the apache software foundation asf under one or more contributor license agreements
apache-1      apache          this product includes software developed by the apache (?:software foundation|group)
agpl-3        november        gnu affero general public license version 3 19 november 2007
lgpl-3        june            gnu lesser general public license version 3 29 june 2007
lgpl-2        february        gnu lesser general public license version 2 1 february 1999
lgpl-2        june            gnu library general public license version 2 june 1991
gpl-3         june            gnu general public license version 3 29 june 2007
gpl-2         june            gnu general public license version 2 june 1991
gpl-1         february        gnu general public license version 1 february 1989
gpl-3         copyleft        the gnu general public license is a free copyleft license for software and other kinds of works
gfdl          invariant       with no invariant sections (?:with )?no front cover texts
mpl-2         mpl             if a copy of the mpl was not distributed with this file
mpl-1         mozilla         the contents of this file are subject to the mozilla public license version 1 [01]
epl           accompanying    the accompanying program is provided under the terms of this eclipse public license
cddl          cddl            cddl header (?:start|end)
zlib          misrepresented  the origin of this software must not be misrepresented
unlicense     unencumbered    this is free and unencumbered software released into the public domain
cc0           waived          has waived all copyright and related or neighbou?ring rights
cc0           deed            the person who associated a work with this deed has dedicated the work to the public domain
openssl       openssl         this product includes software developed by the openssl project
php           php             this product includes php software freely available from
python        psf             this license agreement is between the python software foundation psf
artistic      semblance       maintains some semblance of artistic control over the development of th(?:e|at) package
beerware      beer            you think this stuff is worth it you can buy me a beer in return
json          evil            the software shall be used for good not evil
blessing      blessing        in place of a legal notice here is a blessing
ijg           jpeg            based in part on the work of the independent jpeg group
fsfap         royalty         with or without modification are permitted in any medium without royalty
fsful         unlimited       gives unlimited permission to copy (?:and or )?distribute
ms-pl         governs         this license governs use of the accompanying software if you use the software you accept this license
busl          grant           the licensor may make an additional use grant
elastic       hosted          you may not provide the software to third parties as a hosted or managed service
ogl           sector          contains public sector information licensed under the open government license
"""

_NOTICES = r"""
agpl-3         affero      (?:gnu )?affero general public license (?:as published by the free software foundation )?(?:either )?~3(?: 0)?
lgpl-3         lesser      (?:gnu )?lesser general public license (?:as published by the free software foundation )?(?:either )?~3(?: 0)?
lgpl-2         general     (?:gnu )?(?:lesser|library) general public license (?:as published by the free software foundation )?(?:either )?~2(?: [01])?
gpl-3          general     (?:gnu )?general public license (?:gpl )?(?:as published by the free software foundation )?(?:either )?~3(?: 0)?
gpl-2          general     (?:gnu )?general public license (?:gpl )?(?:as published by the free software foundation )?(?:either )?~2(?: 0)?
gpl-1          general     (?:gnu )?general public license (?:as published by the free software foundation )?(?:either )?version 1
agpl-3         affero      version 3 of the gnu affero general public license
lgpl-3         lesser      version 3 of the gnu lesser general public license
lgpl-2         lesser      version 2 1 of the gnu lesser general public license
gpl-3          gnu         version 3 of the gnu general public license
gpl-2          gnu         version 2 of the gnu general public license
apache-2       apache      apache (?:software )?license ~2(?: 0)?
apache-1       apache      apache (?:software )?license ~1 [01]
mit-0          attribution mit no attribution(?: license)?
mit            terms       under the terms of (?:the|an) mit(?: style)? license
mit            governed    governed by (?:the|an?) mit(?: style)? license
bsd            governed    governed by (?:the|a) bsd(?: style)? license
mpl-2          mozilla     mozilla public license ~2(?: 0)?
mpl-1          mozilla     mozilla public license ~1 [01]
epl-2          eclipse     eclipse public license ~2(?: 0)?
epl-1          eclipse     eclipse public license ~1(?: 0)?
artistic-2     artistic    artistic license ~2(?: 0)?
artistic       perl        under the same terms as (?:the )?perl(?: 5 programming language system)? itself
cc-by-nc-nd    attribution (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa    attribution (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc       attribution (?:creative commons )?attribution non ?commercial
cc-by-nd       attribution (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa       attribution (?:creative commons )?attribution share ?alike
cc-by          attribution creative commons attribution
cc-by          attribution attribution [1-4] [05] (?:international|unported|generic)
cc-by-nc-nd    namensnennung namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa    namensnennung namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc       namensnennung namensnennung nicht ?kommerziell
cc-by-sa       namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by          namensnennung creative commons namensnennung
cc-by-nc-nd    commerciale attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa    commerciale attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc       commerciale attribution pas d[ ’]utilisation commerciale
cc-by-sa       partage     attribution partage dans les mêmes conditions
cc-by-nc-nd    atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa    atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc       atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial
cc-by-sa       atribución,reconocimiento  (?:atribución|reconocimiento) compartir ?igual
cc0            cc0         cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0            zero        creative commons zero
pddl           dedication  public domain dedication (?:and )?license
public-domain  domain      (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
public-domain  domain      this (?:work|file|code|software|text|image) is in the public domain
public-domain  mark        public domain mark(?: 1 0)?
proprietary    proprietary (?:proprietary and confidential|confidential and proprietary)
proprietary    prohibited  unauthori[sz]ed (?:copying|reproduction|distribution)(?: of this (?:file|work|material))?(?: via any medium)? is(?: strictly)? prohibited
proprietary    reproduced  no part of this (?:publication|book|work|document) may be reproduced
proprietary    rewritten   may not be published broadcast rewritten or redistributed
"""

_LICENSE_URLS = r"""
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by          creativecommons  creativecommons org licenses by
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
apache-2       apache           apache org licenses license 2 0
agpl-3         gnu              gnu org licenses agpl(?: 3 0)?
lgpl-3         gnu              gnu org licenses lgpl(?: 3 0)?
lgpl-2         gnu              gnu org licenses (?:old licenses )?lgpl 2 [01]
gpl-3          gnu              gnu org licenses gpl(?: 3 0)?
gpl-2          gnu              gnu org licenses (?:old licenses )?gpl 2 0
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
mit            opensource       opensource org licenses? mit
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
isc            opensource       opensource org licenses? isc
mpl-2          mozilla          mozilla org (?:en us )?mpl 2 0
epl-2          eclipse          eclipse org legal epl (?:2 0|v20)
epl-1          eclipse          eclipse org legal epl v10
boost          boost            boost org license 1 0
unlicense      unlicense        unlicense org
ofl            sil              scripts sil org ofl
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
lppl           lppl             latex project org lppl
php            php              php net license
"""

_BASE_PHRASES = r"""
mit       under   under the mit license
apache-2  apache  apache license version 2
cc-by-nc  nc      cc by nc
"""

_LICENSE_NAMES = r"""
cc-by-nc-nd   cc            cc by nc nd
cc-by-nc-sa   cc            cc by nc sa
cc-by-nd      cc            cc by nd
cc-by-sa      cc            cc by sa
cc-by         cc            cc by (?:[1-4] [05]|license)
cc-by         cc            under (?:the |a )?cc by(?! nc | nd | sa )
agpl-3        agpl,agplv3   (?:gnu )?(?:agpl ~3|agplv3)(?: 0)?
lgpl-3        lgpl,lgplv3   (?:gnu )?(?:lgpl ~3|lgplv3)(?: 0)?
lgpl-2        lgpl,lgplv2   (?:gnu )?(?:lgpl ~2|lgplv2)(?: [01])?
gpl-3         gpl,gplv3     (?:gnu )?(?:gpl ~3|gplv3)(?: 0)?
gpl-2         gpl,gplv2     (?:gnu )?(?:gpl ~2|gplv2)(?: 0)?
agpl          affero        (?:gnu )?affero (?:general public license|gpl)
lgpl          general       (?:gnu )?(?:lesser|library) general public license
gpl           general       (?:gnu )?general public license
agpl          agpl          (?:gnu agpl|agpl licensed?)
lgpl          lgpl          (?:gnu lgpl|lgpl licensed?)
gpl           gpl           (?:gnu gpl|gpl licensed?)
gfdl          documentation (?:gnu )?free documentation license
apache-2      apache        apache ~2(?: 0)? licensed?
apache        apache        apache (?:software )?license
mit           license,licence,licensed,licenced  (?:mit|expat) licensed?
mit           license,licence  license mit
mit           lizenz        unter der mit lizenz
mit           licencia      licencia mit
x11           x11           x11 license
bsd-4-clause  bsd           (?:bsd 4 clause|(?:4|four) clause bsd|original bsd license)(?: license)?
bsd-3-clause  bsd           (?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd license)(?: license)?
bsd-2-clause  bsd           (?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd license)(?: license)?
bsd-2-clause  freebsd       freebsd license
0bsd          bsd           (?:bsd zero clause|zero clause bsd)(?: license)?
bsd           bsd           bsd(?: style)? licensed?
isc           isc           isc licensed?
mpl-2         mpl           mpl ~2 0
mpl-1         mpl           mpl ~1 [01]
mpl           mozilla       mozilla public license
npl           netscape      netscape public license
epl-2         epl           epl ~2 0
epl-1         epl           epl ~1 0
epl           eclipse       eclipse public license
edl           eclipse       eclipse distribution license
cddl          distribution  common development and distribution license
cpal          attribution   common public attribution license
cpl           common        common public license
ipl           ibm           ibm public license
eupl          european      european union public license
eupl          eupl          eupl ~1 [012]
cecill        cecill        (?:cecill(?: [bc])? license|license cecill)
osl           open          open software license
afl           academic      academic free license
ecl           educational   educational community license
artistic      artistic      (?:perl artistic license|under the artistic license)
boost         boost         boost software license
zlib          zlib          zlib(?: libpng)? license
libpng        libpng        libpng license
ms-pl         microsoft     microsoft public license
ms-rl         microsoft     microsoft reciprocal license
apsl          apple         apple public source license
python        python        python software foundation license
php           php           php license ~3
ruby          ruby          ruby(?: s)? license
postgresql    postgresql    postgresql license
openssl       openssl       openssl license
openldap      openldap      openldap public license
ncsa          ncsa          ncsa open source license
sleepycat     sleepycat     sleepycat (?:public )?license
zpl           zope          zope public license
qpl           q             q public license
lppl          latex         latex project public license
ofl           font          (?:sil )?open font license
ufl           ubuntu        ubuntu font license
w3c           w3c           w3c (?:software|document)(?: and document)?(?: notice and)? license
unicode       unicode       unicode (?:inc )?license
upl           permissive    universal permissive license
mulan         mulan         mulan (?:permissive software license|psl)
blueoak       oak           blue oak model license
nasa          nasa          nasa open source agreement
cern-ohl      cern          cern (?:open hardware license|ohl)
vim           vim           vim license
wtfpl         wtfpl         wtfpl
beerware      beer,beerware beer ?ware license
unlicense     unlicense     the unlicense
sspl          server        server side public license
busl          business      business source license
elastic       elastic       elastic license
fsl           functional    functional source license
commons-clause clause       commons clause
polyform      polyform      polyform (?:noncommercial|shield|strict|small business|perimeter|free trial)
hippocratic   hippocratic   hippocratic license
openrail      rail,openrail (?:creativeml|bigscience|bigcode) open ?rail
odbl          database      open database license
odc-by        commons       open data commons attribution license
cdla          community     community data license agreement
ogl           government    open government license
etalab        ouverte       license ouverte
dl-de         datenlizenz   datenlizenz deutschland
fal           art           (?:free art license|license art libre)
opl           publication   open publication license
open-game     game,gaming   open gam(?:e|ing) license
"""

_RIGHTS_RESERVED = r"""
all-rights-reserved  reserved     all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  réservés     tous droits réservés
all-rights-reserved  reservados   todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati    tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden alle rechten voorbehouden
creative-commons     reserved     some rights reserved
creative-commons     creative     (?:creative commons license|license creative commons)
eula                 agreement    end user license agreement
non-commercial       only         for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only        only         for (?:academic|research) (?:use|purposes) only
no-mining            mining       rights for text and data mining
crown-copyright      crown        crown copyright
"""


def _parse_rules(
    table: str, confidence: float, base: bool = False
) -> list[LicenseRule]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        if not base and "unlicense" not in pattern:
            pattern = pattern.replace("license", "licen[cs]e").replace(
                "~", "(?:version |v ?)?"
            )
        label = None if label == "-" else label
        rules.append(
            LicenseRule(label, tuple(keywords.split(",")), pattern, confidence, base)
        )
    return rules


RULES = (
    *_parse_rules(_NEGATIONS, 0.0),
    *_parse_rules(_SPDX_TAGS, 1.0),
    *_parse_rules(_LICENSE_TEXTS, 0.95),
    *_parse_rules(_NOTICES, 0.9),
    *_parse_rules(_LICENSE_URLS, 0.85),
    *_parse_rules(_BASE_PHRASES, 0.8, base=True),
    *_parse_rules(_LICENSE_NAMES, 0.7),
    *_parse_rules(_RIGHTS_RESERVED, 0.5),
)
