"""Signature rules of the licence scan: which words name a licence, and in which phrases they grant it."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """``pattern`` runs only over texts holding ``keyword``; of overlapping finds the lower ``rank`` wins.

    A keyword is a whole word, or with a ``*`` at its end the beginning of one. A space that may be missing is written
    ``(?: )?`` in the pattern.
    """

    rank: int
    label: str
    keyword: str
    pattern: str
    weight: float


# Label, keyword that every spelling holds, and the spellings as a regular expression over lower-case words. Within a
# group, exact versions stand before the general name.
LICENCES = """
mit | mit | (?:mit x11|x11 mit|mit)
mit | expat | expat
mit-0 | mit | mit (?:0|no attribution)
apache-2.0 | apache | apache(?: software)?(?: license)?(?: version)? (?:2 0|2)
apache-1.1 | apache | apache(?: software)?(?: license)?(?: version)? 1 1
apache | apache | apache(?: software)?
lgpl-3.0 | lesser | gnu lesser general public license(?: version)? (?:3|v3|3 0)
lgpl-2.1 | lesser | gnu lesser general public license(?: version)? (?:2 1|v2 1)
lgpl | lesser | (?:gnu )?lesser general public
lgpl | lgpl* | (?:gnu )?lgpl(?:(?: )?v?[23](?: [01])?)?
agpl-3.0 | affero | gnu affero general public license(?: version)? (?:3|v3|3 0)
agpl | affero | (?:gnu )?affero general public
agpl | agpl* | (?:gnu )?agpl(?:(?: )?v?3(?: 0)?)?
gpl-3.0 | general | gnu general public license(?: version)? (?:3|v3|3 0)
gpl-2.0 | general | gnu general public license(?: version)? (?:2|v2|2 0)
gpl | general | (?:gnu )?general public
gpl | gpl* | (?:gnu )?gpl(?:(?: )?v?[123](?: 0)?)?
gfdl | documentation | (?:gnu )?free documentation
bsd-4-clause | bsd | (?:original|4 clause|four clause) bsd
bsd-3-clause | bsd | (?:new|revised|modified|3 clause|three clause) bsd
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd
bsd-3-clause | bsd | bsd (?:3|three) clause
bsd-2-clause | bsd | bsd (?:2|two) clause
0bsd | bsd | (?:zero clause bsd|bsd zero clause)
0bsd | 0bsd | 0bsd
bsd | bsd | bsd(?: style)?
isc | isc | isc
mpl-2.0 | mozilla | mozilla public license(?: version)? (?:2 0|2)
mpl-1.1 | mozilla | mozilla public license(?: version)? 1 1
mpl | mozilla | mozilla public
mpl | mpl | mpl(?: [12] [01])?
epl-2.0 | eclipse | eclipse public license(?: version)? (?:2 0|2|v2)
epl-1.0 | eclipse | eclipse public license(?: version)? (?:1 0|1|v1)
epl | eclipse | eclipse public
edl | eclipse | eclipse distribution
cddl | development | common development and distribution
cddl | cddl | cddl(?: 1 [01])?
cpl | common | common public
cpal | attribution | common public attribution
ipl | ibm | ibm public
eupl | european | european union public
eupl | eupl | eupl(?: 1 [12])?
cecill | cecill | cecill(?: (?:b|c|2 [01]))?
osl | open | open software
afl | academic | academic free
artistic-2.0 | artistic | artistic license(?: version)? (?:2 0|2)
artistic | artistic | (?:clarified |perl )?artistic
ruby | ruby | ruby
php | php | php
python | python | python(?: software foundation)?
zope | zope | zope public
zlib | zlib | zlib(?: libpng)?
libpng | libpng | libpng
openssl | openssl | (?:dual )?openssl(?: ssleay)?
curl | curl | curl
ijg | jpeg | independent jpeg group
icu | icu | (?:icu|unicode icu)
unicode | unicode | unicode(?: data files and software)?
boost | boost | boost software
boost | bsl | bsl 1 0
wtfpl | wtfpl | wtfpl
wtfpl | want | do what the fuck you want to public
beerware | beer* | beer(?: )?ware
unlicense | unlicense | (?:the )?unlicense
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
ms-pl | microsoft | microsoft public
ms-rl | microsoft | microsoft reciprocal
intel | intel | intel (?:open source|simplified software)
apple | apple | apple public source
nokia | nokia | nokia open source
sun | sun | sun (?:public|industry standards source)
sgi | sgi | sgi free software
qpl | public | qt?(?: public)
lppl | latex | latex project public
ofl | font | (?:sil )?open font
ubuntu-font | font | ubuntu font
bitstream-vera | vera | bitstream vera(?: fonts)?
postgresql | postgresql | postgresql
mulan | mulan | mulan (?:psl|permissive software)(?: v?[12])?
odbl | database | open (?:data commons open )?database
odc-by | commons | open data commons attribution
pddl | domain | public domain dedication and
ogl | government | open government
cdla | community | community data (?:license )?agreement
cc0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd | attribution | (?:creative commons )?attribution non(?: )?commercial no(?: )?deriv(?:s|atives|ative works)
cc-by-nc-sa | attribution | (?:creative commons )?attribution non(?: )?commercial share(?: )?alike
cc-by-nc | attribution | (?:creative commons )?attribution non(?: )?commercial
cc-by-nd | attribution | (?:creative commons )?attribution no(?: )?deriv(?:s|atives|ative works)
cc-by-sa | attribution | (?:creative commons )?attribution share(?: )?alike
cc-by | attribution | (?:creative commons )attribution
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by | cc | cc by(?: [1-4] [05])?
creative-commons | commons | creative commons
elastic | elastic | elastic(?: license)?(?: 2 0)?
sspl | server | server side public
busl | business | business source
proprietary | proprietary | proprietary(?: software)?
commercial | commercial | commercial(?: software)?
"""

#: Verbs that grant a licence without the word itself.
GRANTS = "released|distributed|available|published|provided"

#: Labels whose names are ordinary words or products as well, so that a grant has to call them a licence.
COMMON_NAMES = {
    "apple", "artistic", "boost", "commercial", "curl", "elastic", "icu", "intel", "isc", "libpng", "openssl", "php",
    "postgresql", "proprietary", "python", "ruby", "ubuntu-font", "unicode", "zlib",
}

# The phrases a licence's name stands in, by falling strength: a machine-readable tag, a grant, a plain mention.
PHRASES = (
    (0.95, "spdx license identifier (?:{name})"),
    (0.9, f"(?:licen[cs]ed|{GRANTS}) under (?:the )?(?:terms of the )?(?:{{name}}){{called}}"),
    (0.6, "(?:{name}) licen[cs]e"),
)

# Label, keyword and wording of well-known licence texts and notices, which often stand without the licence's name.
WORDINGS = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
mit | hereby | permission is hereby granted free of charge
isc | hereby | with or without fee is hereby granted
bsd | redistribution* | redistributions? and use in source and binary forms
bsd-3-clause | neither | neither the names? of
bsd | redistributions | redistributions of source code must retain
gpl | redistribute | free software you can redistribute it and or modify
gpl | verbatim | permitted to copy and distribute verbatim copies
apache-2.0 | compliance | except in compliance with the license
mpl-2.0 | source | source code form is subject to the terms of the mozilla public license
zlib | misrepresented | origin of this software must not be misrepresented
boost | machine | solely in the form of machine executable object code generated by
unlicense | unencumbered | free and unencumbered software released into the public domain
cc0 | waive* | waives? all (?:of his or her )?(?:rights|copyright and related)
proprietary | prohibited | unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: of this (?:file|software))?(?: via any medium)? is strictly prohibited
"""
WORDING_WEIGHT = 0.8
#: Every text that a rule can match holds one of these, besides the grants.
TRIGGERS = "licen|hereby granted|redistribut|neither the name|verbatim copies|misrepresented|object code generated|unencumbered|waive|strictly prohibited"


def table(lines: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in lines.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules in order of rank: stronger phrases first, then the order of the licences, then wordings."""
    named = [
        (label, keyword, phrase.format(name=name, called=" licen[cs]e" if label in COMMON_NAMES else "(?: licen[cs]e)?"), weight)
        for weight, phrase in PHRASES for label, keyword, name in table(LICENCES)
    ]
    worded = [(label, keyword, wording, WORDING_WEIGHT) for label, keyword, wording in table(WORDINGS)]
    return [Rule(rank, *rule) for rank, rule in enumerate(named + worded)]
