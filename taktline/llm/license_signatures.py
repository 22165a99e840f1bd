"""Signatures for detecting licenses and rights notices.

Each pattern is a regular expression matched against whole words, lowercased and separated by single spaces,
so ``GPL-2.0+`` is normalized to ``gpl 2 0``. The uppercase part of a pattern is its keyword, which every
match must contain. Among signatures of equal strength, the earlier one takes priority.
"""

import re
from dataclasses import dataclass

# Confidence by match type: a machine-readable tag, a sentence from the license text, the license URL,
# its name with a version, its name alone, or an ambiguous short form.
TAG = 0.99
WORDING = 0.95
ADDRESS = 0.9
VERSION = 0.85
NAME = 0.7
HINT = 0.4


@dataclass(frozen=True)
class Signature:
    """A detection rule: a match of ``pattern`` indicates ``label`` with confidence ``strength``, from 0 to 1."""

    label: str
    strength: float
    pattern: str

    def __post_init__(self) -> None:
        required_part, n_replaced = self.pattern, True
        while n_replaced:
            required_part, n_replaced = re.subn(
                r"\([^()]*\)|\[[^]]*]|[^])][?*]", "#", required_part
            )
        if (
            "|" in required_part
            or not self.keyword
            or self.keyword.upper() not in required_part
        ):
            raise ValueError(
                f"{self.pattern!r} needs a keyword in capitals, outside all groups and alternatives."
            )

    @property
    def keyword(self) -> str:
        return max(
            re.findall("[A-Z](?:[A-Z ]*[A-Z])?", self.pattern), key=len, default=""
        ).lower()


def _build_version_pattern(major: int, minor: int = 0) -> str:
    """Build a regex for the version after a license name, such as ``2``, ``v2`` or ``version 2.0``."""
    return f" ?(version |ver |v ?)?{major}" + (
        f" {minor}" if minor else "( 0)?(?! [1-9] )"
    )


_LICENCE = "licen[cs]e"
_SPDX = "SPDX LICENSE IDENTIFIER"
_ONLY_OR_LATER = "( only| or later)?"
_BY_FSF = "( as published by the free software foundation)?( either)?"
_GNU_SITE = "GNU ORG (licenses|copyleft)( old licenses)?"
_OSI_SITE = "OPENSOURCE ORG licenses?"
_CC_SITE = "CREATIVECOMMONS org licenses"
_CC_NAME = "CREATIVE COMMONS attribution"
_CC_VERSION = "( [1-4] [05])?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"

# Four generic license names that are reported even when a more specific signature overlaps them.
BASE_SIGNATURES = (
    Signature("gpl", NAME, "GNU GENERAL PUBLIC LICENSE"),
    Signature("apache", NAME, "APACHE LICENSE"),
    Signature("cc-by", NAME, "CC BY"),
    Signature("mit", NAME, "MIT LICENSE"),
)

_GNU_LICENSES = {
    "gpl-3.0": (
        (TAG, f"{_SPDX} gpl 3 0{_ONLY_OR_LATER}"),
        (ADDRESS, f"{_GNU_SITE} gpl 3 0"),
        (
            VERSION,
            f"(gnu )?GENERAL PUBLIC {_LICENCE}( gpl)?{_BY_FSF}{_build_version_pattern(3)}",
        ),
        (VERSION, f"(gnu )?GPL{_build_version_pattern(3)}{_ONLY_OR_LATER}"),
        (VERSION, f"version 3 of the GNU GENERAL PUBLIC {_LICENCE}"),
        (
            WORDING,
            "is a free COPYLEFT license for software and other kinds of works(?! specifically)",
        ),
    ),
    "gpl-2.0": (
        (TAG, f"{_SPDX} gpl 2 0{_ONLY_OR_LATER}"),
        (ADDRESS, f"{_GNU_SITE} gpl 2 0"),
        (
            VERSION,
            f"(gnu )?GENERAL PUBLIC {_LICENCE}( gpl)?{_BY_FSF}{_build_version_pattern(2)}",
        ),
        (VERSION, f"(gnu )?GPL{_build_version_pattern(2)}{_ONLY_OR_LATER}"),
        (VERSION, f"version 2 of the GNU GENERAL PUBLIC {_LICENCE}"),
    ),
    "gpl-1.0": (
        (
            VERSION,
            f"(gnu )?GENERAL PUBLIC {_LICENCE}{_BY_FSF}{_build_version_pattern(1)}",
        ),
    ),
    "gpl": (
        (ADDRESS, f"{_GNU_SITE} gpl"),
        (NAME, "GNU (general )?public licence"),
        (NAME, "GNU PUBLIC license"),
        (NAME, "GNU GPL"),
        (NAME, f"GPL {_LICENCE}d?"),
        (NAME, "under (the terms of )?(the )?GPL"),
        (NAME, "LICENCE PUBLIQUE générale gnu"),
        (NAME, "LICENCIA pública general (de )?gnu"),
    ),
    "agpl-3.0": (
        (TAG, f"{_SPDX} agpl 3 0{_ONLY_OR_LATER}"),
        (ADDRESS, f"{_GNU_SITE} agpl 3 0"),
        (
            VERSION,
            f"(gnu )?AFFERO (general public {_LICENCE}|gpl){_BY_FSF}{_build_version_pattern(3)}",
        ),
        (VERSION, f"(gnu )?AGPL{_build_version_pattern(3)}{_ONLY_OR_LATER}"),
        (
            WORDING,
            "ensure COOPERATION with the community in the case of network server software",
        ),
    ),
    "agpl": (
        (NAME, f"(gnu )?AFFERO (general public {_LICENCE}|gpl)"),
        (HINT, "(gnu )?AGPL"),
    ),
    "lgpl-3.0": (
        (TAG, f"{_SPDX} lgpl 3 0{_ONLY_OR_LATER}"),
        (ADDRESS, f"{_GNU_SITE} lgpl 3 0"),
        (
            VERSION,
            f"(gnu )?LESSER GENERAL public {_LICENCE}{_BY_FSF}{_build_version_pattern(3)}",
        ),
        (VERSION, f"(gnu )?LGPL{_build_version_pattern(3)}{_ONLY_OR_LATER}"),
    ),
    "lgpl-2.1": (
        (TAG, f"{_SPDX} lgpl 2 1{_ONLY_OR_LATER}"),
        (ADDRESS, f"{_GNU_SITE} lgpl 2 1"),
        (
            VERSION,
            f"(gnu )?LESSER GENERAL public {_LICENCE}{_BY_FSF}{_build_version_pattern(2, 1)}",
        ),
        (VERSION, f"(gnu )?LGPL{_build_version_pattern(2, 1)}{_ONLY_OR_LATER}"),
    ),
    "lgpl-2.0": (
        (TAG, f"{_SPDX} lgpl 2 0{_ONLY_OR_LATER}"),
        (
            NAME,
            f"(gnu )?LIBRARY GENERAL public {_LICENCE}({_BY_FSF}{_build_version_pattern(2)})?",
        ),
        (
            VERSION,
            f"(gnu )?LESSER GENERAL public {_LICENCE}{_BY_FSF}{_build_version_pattern(2)}",
        ),
    ),
    "lgpl": (
        (NAME, f"(gnu )?LESSER (gnu )?(general public {_LICENCE}|gpl)"),
        (HINT, "(gnu )?LGPL"),
    ),
    "gfdl": (
        (TAG, f"{_SPDX} gfdl 1 [123]{_ONLY_OR_LATER}"),
        (ADDRESS, f"{_GNU_SITE} fdl"),
        (WORDING, "with no INVARIANT SECTIONS (with )?no front cover texts"),
        (NAME, f"(gnu )?FREE DOCUMENTATION {_LICENCE}"),
        (NAME, "GNU LIZENZ für freie dokumentation"),
        (HINT, "(gnu |g)FDL"),
    ),
    "classpath-exception": (
        (WORDING, "give you permission to LINK THIS LIBRARY with independent modules"),
        (NAME, "CLASSPATH exception"),
    ),
    "gcc-exception": ((NAME, "GCC (runtime library )?exception"),),
}

_CREATIVE_COMMONS_LICENSES = {
    "cc-by-nc-sa": (
        (ADDRESS, f"{_CC_SITE} by nc sa{_CC_VERSION}"),
        (NAME, f"{_CC_NAME} {_NC} {_SA}{_CC_VERSION}"),
        (NAME, f"(cc|creative commons) BY NC SA{_CC_VERSION}"),
        (
            NAME,
            "NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen",
        ),
        (NAME, "(atribución|reconocimiento) no ?COMERCIAL compartir ?igual"),
    ),
    "cc-by-nc-nd": (
        (ADDRESS, f"{_CC_SITE} by (nc nd|nd nc){_CC_VERSION}"),
        (NAME, f"{_CC_NAME} {_NC} {_ND}{_CC_VERSION}"),
        (NAME, f"(cc|creative commons) BY NC ND{_CC_VERSION}"),
        (NAME, "NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(en)?"),
        (
            NAME,
            "(atribución|reconocimiento) no ?COMERCIAL sin ?(obra ?derivada|derivadas)",
        ),
    ),
    "cc-by-nc": (
        (ADDRESS, f"{_CC_SITE} by nc{_CC_VERSION}"),
        (NAME, f"{_CC_NAME} {_NC}{_CC_VERSION}"),
        (NAME, f"(cc|creative commons) BY NC{_CC_VERSION}"),
        (NAME, "NAMENSNENNUNG nicht ?kommerziell"),
        (NAME, "(atribución|reconocimiento) no ?COMERCIAL"),
        (NAME, "(creative commons )?ATTRIBUTION pas d[ ’]utilisation commerciale"),
    ),
    "cc-by-sa": (
        (ADDRESS, f"{_CC_SITE} by sa{_CC_VERSION}"),
        (NAME, f"{_CC_NAME} {_SA}{_CC_VERSION}"),
        (NAME, f"(cc|creative commons) BY SA{_CC_VERSION}"),
        (NAME, "NAMENSNENNUNG weitergabe unter gleichen bedingungen"),
        (NAME, "(atribución|reconocimiento) COMPARTIR ?igual"),
        (NAME, "(creative commons )?ATTRIBUTION partage dans les mêmes conditions"),
    ),
    "cc-by-nd": (
        (ADDRESS, f"{_CC_SITE} by nd{_CC_VERSION}"),
        (NAME, f"{_CC_NAME} {_ND}{_CC_VERSION}"),
        (NAME, f"CC BY ND{_CC_VERSION}"),
        (NAME, "NAMENSNENNUNG keine ?bearbeitung(en)?"),
        (NAME, "(creative commons )?ATTRIBUTION pas de modification"),
    ),
    "cc-by": (
        (TAG, f"{_SPDX} cc by [1-4] [05]"),
        (ADDRESS, f"{_CC_SITE} by{_CC_VERSION}"),
        (VERSION, "CC BY [1-4] [05]"),
        (NAME, f"{_CC_NAME}{_CC_VERSION}"),
        (NAME, "CREATIVE COMMONS (namensnennung|atribución|reconocimiento) [1-4] [05]"),
    ),
    "cc0": (
        (TAG, f"{_SPDX} cc0 1 0"),
        (ADDRESS, "CREATIVECOMMONS org publicdomain zero( 1 0)?"),
        (
            WORDING,
            "(waived|dedicated) ALL COPYRIGHT and related (or|and) neighbou?ring rights",
        ),
        (NAME, "CREATIVE COMMONS (zero|cc0)"),
        (NAME, f"CC(0| zero) (1 0|universal|{_LICENCE}|public domain)"),
    ),
    "creative-commons": (
        (HINT, f"CREATIVE COMMONS ({_LICENCE}|lizenz)"),
        (HINT, "licenc(e|ia) CREATIVE COMMONS"),
    ),
}

_PERMISSIVE_LICENSES = {
    "apache-2.0": (
        (TAG, f"{_SPDX} apache 2 0"),
        (ADDRESS, "APACHE ORG licenses license 2 0"),
        (ADDRESS, f"{_OSI_SITE} apache 2 0"),
        (
            WORDING,
            "licensed to the APACHE SOFTWARE foundation asf under one or more contributor license agreements",
        ),
        (VERSION, f"APACHE (software |public )?{_LICENCE}{_build_version_pattern(2)}"),
        (VERSION, f"APACHE{_build_version_pattern(2)} {_LICENCE}d?"),
        (VERSION, f"({_LICENCE}|under( the)?) APACHE{_build_version_pattern(2)}"),
    ),
    "apache-1.1": (
        (TAG, f"{_SPDX} apache 1 1"),
        (VERSION, f"APACHE (software )?{_LICENCE}{_build_version_pattern(1, 1)}"),
    ),
    "apache": ((NAME, f"APACHE (software {_LICENCE}|licence|licensed)"),),
    "llvm-exception": ((NAME, "with LLVM exceptions?"),),
    "mit-0": ((TAG, f"{_SPDX} mit 0"), (NAME, "MIT NO ATTRIBUTION")),
    "mit": (
        (TAG, f"{_SPDX} mit"),
        (
            WORDING,
            "permission is HEREBY GRANTED free of charge to any person obtaining a copy of this software",
        ),
        (
            WORDING,
            "shall be included in all copies or SUBSTANTIAL PORTIONS of the software",
        ),
        (ADDRESS, f"{_OSI_SITE} mit( license)?"),
        (NAME, "MIT LICEN(ce|sed)"),
        (NAME, f"MIT STYLE {_LICENCE}"),
        (NAME, "(licens|releas|distribut)ED UNDER (the )?mit"),
        (NAME, f"EXPAT {_LICENCE}"),
        (NAME, "unter der MIT LIZENZ"),
        (NAME, "LICEN(se|ce|cia) mit"),
    ),
    "x11": (
        (WORDING, "the name of the X CONSORTIUM shall not be used in advertising"),
        (NAME, "x11 LICEN[cs]e"),
    ),
    "bsd-4-clause": (
        (TAG, f"{_SPDX} bsd 4 clause"),
        (
            WORDING,
            "all ADVERTISING MATERIALS mentioning features or use of this software must display",
        ),
        (VERSION, f"((4|four) clause|original) BSD {_LICENCE}"),
    ),
    "bsd-3-clause": (
        (TAG, f"{_SPDX} bsd 3 clause"),
        (
            WORDING,
            "be used to ENDORSE OR PROMOTE products derived from this software without specific prior",
        ),
        (ADDRESS, f"{_OSI_SITE} bsd 3 clause"),
        (VERSION, f"BSD (3|three) clause( {_LICENCE})?"),
        (VERSION, f"((3|three) clause|new|modified|revised) BSD {_LICENCE}"),
    ),
    "bsd-2-clause": (
        (TAG, f"{_SPDX} bsd 2 clause"),
        (ADDRESS, f"{_OSI_SITE} bsd 2 clause"),
        (VERSION, f"BSD (2|two) clause( {_LICENCE})?"),
        (VERSION, f"((2|two) clause |simplified |free)BSD {_LICENCE}"),
    ),
    "0bsd": (
        (TAG, f"{_SPDX} 0bsd"),
        (VERSION, "BSD zero clause"),
        (VERSION, f"zero clause BSD( {_LICENCE})?"),
    ),
    "bsd": (
        (
            WORDING,
            "REDISTRIBUTION and use in source and binary forms with or without modification are permitted",
        ),
        (NAME, f"BSD (style |like )?{_LICENCE}d?"),
    ),
    "isc": (
        (TAG, f"{_SPDX} isc"),
        (
            WORDING,
            "distribute this software for any purpose with or without fee is HEREBY GRANTED provided",
        ),
        (NAME, "ISC LICEN[cs]e"),
    ),
    "zlib": (
        (TAG, f"{_SPDX} zlib"),
        (WORDING, "the origin of this software must not be MISREPRESENTED"),
        (NAME, f"ZLIB (libpng )?{_LICENCE}"),
    ),
    "boost": (
        (TAG, f"{_SPDX} bsl 1 0"),
        (ADDRESS, "BOOST org license 1 0"),
        (NAME, f"BOOST software {_LICENCE}({_build_version_pattern(1)})?"),
    ),
    "python": (
        (TAG, f"{_SPDX} (python|psf) 2 0"),
        (NAME, f"PYTHON SOFTWARE foundation {_LICENCE}"),
        (NAME, "PSF LICEN[cs]e( agreement)?"),
    ),
    "postgresql": ((TAG, f"{_SPDX} postgresql"), (NAME, f"POSTGRESQL {_LICENCE}")),
    "openssl": (
        (
            WORDING,
            "software developed by the OPENSSL project for use in the openssl toolkit",
        ),
        (NAME, f"OPENSSL {_LICENCE}"),
    ),
    "php": ((ADDRESS, "PHP NET license 3 01?"), (NAME, "PHP LICEN[cs]e")),
    "ruby": (
        (NAME, f"RUBY (s )?{_LICENCE}"),
        (WORDING, "under the same terms as RUBY"),
    ),
    "artistic": (
        (TAG, f"{_SPDX} artistic [12] 0"),
        (
            WORDING,
            "under the same terms as (the )?PERL (5 programming language system )?itself",
        ),
        (
            VERSION,
            f"ARTISTIC {_LICENCE}({_build_version_pattern(1)}|{_build_version_pattern(2)})",
        ),
    ),
    "ncsa": ((NAME, f"(university of illinois )?NCSA open source {_LICENCE}"),),
    "afl": ((TAG, f"{_SPDX} afl [123] [012]"), (NAME, f"ACADEMIC FREE {_LICENCE}")),
    "upl": ((TAG, f"{_SPDX} upl 1 0"), (NAME, f"UNIVERSAL PERMISSIVE {_LICENCE}")),
    "ecl": ((NAME, f"EDUCATIONAL COMMUNITY {_LICENCE}"),),
    "zpl": ((NAME, f"ZOPE public {_LICENCE}"),),
    "w3c": ((NAME, f"w3c SOFTWARE (and document )?(notice and )?{_LICENCE}"),),
    "unicode": (
        (ADDRESS, "UNICODE org (license|copyright)"),
        (NAME, f"UNICODE (inc )?{_LICENCE}"),
    ),
    "blue-oak": ((NAME, f"BLUE OAK model {_LICENCE}"),),
    "mulan": ((NAME, f"MULAN (psl|permissive software {_LICENCE})"),),
    "ms-pl": ((TAG, f"{_SPDX} ms pl"), (NAME, f"MICROSOFT public {_LICENCE}")),
    "wtfpl": ((NAME, "WTFPL"),),
    "beerware": (
        (WORDING, "you can buy me a BEER IN RETURN"),
        (NAME, "beer ?WARE LICEN[cs]e"),
    ),
    "unlicense": (
        (TAG, f"{_SPDX} unlicense"),
        (
            WORDING,
            "this is free and UNENCUMBERED software released into the public domain",
        ),
        (ADDRESS, "UNLICENSE org"),
        (NAME, "the UNLICENSE"),
    ),
    "public-domain": (
        (ADDRESS, "CREATIVECOMMONS org publicdomain mark"),
        (NAME, "(released|placed|dedicated|put) (in|into|to) the PUBLIC DOMAIN"),
        (NAME, "this (work|file|code|image|text|software) is in the PUBLIC DOMAIN"),
        (WORDING, "the author DISCLAIMS COPYRIGHT to this source code"),
        (HINT, "(ist|sind) GEMEINFREI"),
        (HINT, "dans le DOMAINE PUBLIC"),
        (HINT, "(de|en el) DOMINIO público"),
    ),
}

_RECIPROCAL_LICENSES = {
    "mpl-2.0": (
        (TAG, f"{_SPDX} mpl 2 0"),
        (WORDING, "if a copy of the MPL WAS NOT distributed with this file"),
        (ADDRESS, "MOZILLA org (en us )?mpl 2 0"),
        (VERSION, f"MOZILLA public {_LICENCE}{_build_version_pattern(2)}"),
        (VERSION, f"MPL{_build_version_pattern(2)}"),
    ),
    "mpl-1.1": (
        (TAG, f"{_SPDX} mpl 1 1"),
        (VERSION, f"MOZILLA public {_LICENCE}{_build_version_pattern(1, 1)}"),
    ),
    "mpl": ((NAME, f"MOZILLA public {_LICENCE}"),),
    "epl-2.0": (
        (TAG, f"{_SPDX} epl 2 0"),
        (ADDRESS, "ECLIPSE org legal epl (2 0|v20)"),
        (VERSION, f"ECLIPSE public {_LICENCE}{_build_version_pattern(2)}"),
    ),
    "epl-1.0": (
        (TAG, f"{_SPDX} epl 1 0"),
        (ADDRESS, "ECLIPSE org legal epl v10"),
        (VERSION, f"ECLIPSE public {_LICENCE}{_build_version_pattern(1)}"),
    ),
    "epl": ((NAME, f"ECLIPSE public {_LICENCE}"),),
    "cddl": (
        (TAG, f"{_SPDX} cddl 1 [01]"),
        (NAME, f"COMMON DEVELOPMENT and distribution {_LICENCE}"),
        (HINT, "CDDL( header start)?"),
    ),
    "eupl": (
        (TAG, f"{_SPDX} eupl 1 [012]"),
        (
            VERSION,
            f"EUPL({_build_version_pattern(1, 1)}|{_build_version_pattern(1, 2)})",
        ),
        (NAME, f"EUROPEAN UNION public {_LICENCE}"),
    ),
    "cecill": (
        (ADDRESS, "CECILL info"),
        (NAME, f"CECILL ([bc] )?{_LICENCE}"),
        (NAME, "licence CECILL"),
    ),
    "osl": ((TAG, f"{_SPDX} osl [123] [01]"), (NAME, f"OPEN SOFTWARE {_LICENCE}")),
    "cpl": ((NAME, f"COMMON PUBLIC {_LICENCE}"),),
    "cpal": ((NAME, f"COMMON PUBLIC attribution {_LICENCE}"),),
    "ms-rl": ((NAME, f"MICROSOFT reciprocal {_LICENCE}"),),
    "apsl": ((NAME, f"APPLE PUBLIC source {_LICENCE}"),),
    "lppl": (
        (ADDRESS, "latex project org LPPL"),
        (NAME, f"LATEX PROJECT public {_LICENCE}"),
    ),
    "ofl": (
        (TAG, f"{_SPDX} ofl 1 [01]"),
        (ADDRESS, "scripts SIL ORG ofl"),
        (NAME, f"(sil )?OPEN FONT {_LICENCE}"),
    ),
}

_DATA_AND_MODEL_LICENSES = {
    "odbl": (
        (ADDRESS, "OPENDATACOMMONS org licenses odbl"),
        (NAME, f"OPEN DATABASE {_LICENCE}"),
        (HINT, "ODBL"),
    ),
    "odc-by": (
        (ADDRESS, "OPENDATACOMMONS org licenses by"),
        (NAME, f"OPEN DATA COMMONS attribution {_LICENCE}"),
    ),
    "pddl": ((NAME, f"PUBLIC DOMAIN dedication (and )?{_LICENCE}"),),
    "cdla": (
        (NAME, f"COMMUNITY DATA {_LICENCE} agreement"),
        (NAME, "CDLA (permissive|sharing)"),
    ),
    "open-government": (
        (NAME, f"OPEN GOVERNMENT {_LICENCE}"),
        (NAME, "LICENCE OUVERTE"),
        (NAME, "DATENLIZENZ deutschland"),
    ),
    "free-art": ((NAME, f"FREE ART {_LICENCE}"), (NAME, "LICENCE ART libre")),
    "open-rail": (
        (NAME, f"(creativeml|bigscience) open ?RAIL( m)?( {_LICENCE})?"),
        (NAME, "RESPONSIBLE AI licenses?"),
    ),
}

_RESTRICTED_LICENSES = {
    "sspl": ((TAG, f"{_SPDX} sspl 1 0"), (NAME, f"SERVER SIDE public {_LICENCE}")),
    "busl": ((TAG, f"{_SPDX} busl 1 1"), (NAME, f"BUSINESS SOURCE {_LICENCE}")),
    "elastic": ((NAME, f"ELASTIC {_LICENCE}({_build_version_pattern(2)})?"),),
    "commons-clause": ((NAME, f"COMMONS CLAUSE( {_LICENCE} condition)?"),),
    "polyform": (
        (NAME, "POLYFORM (noncommercial|shield|strict|small business|free trial)"),
    ),
    "json": ((WORDING, "the software shall be used for GOOD NOT EVIL"),),
    "all-rights-reserved": (
        (NAME, "ALL RIGHTS (are )?reserved"),
        (NAME, "alle rechte VORBEHALTEN"),
        (NAME, "TOUS DROITS r.serv.s"),
        (NAME, "todos los DERECHOS reservados"),
        (NAME, "todos os DIREITOS reservados"),
        (NAME, "tutti i DIRITTI (sono )?riservati"),
        (NAME, "alle rechten VOORBEHOUDEN"),
    ),
    "proprietary": (
        (WORDING, "no part of this (book|publication|document|work) may be REPRODUCED"),
        (
            WORDING,
            "UNAUTHORI[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} is (strictly )?prohibited",
        ),
        (WORDING, "may not be published broadcast REWRITTEN or redistributed"),
        (NAME, "PROPRIETARY and confidential"),
        (NAME, "confidential and PROPRIETARY"),
        (HINT, f"END USER {_LICENCE} agreement"),
    ),
    "non-commercial": (
        (NAME, "for (personal (and )?)?non ?COMMERCIAL (use|purposes) only"),
        (NAME, "not (for|be used for) COMMERCIAL (use|purposes)"),
        (HINT, "for (research|academic|educational) PURPOSES ONLY"),
    ),
    "no-ai-training": (
        (
            NAME,
            "NOT BE USED (for|to) train(ing)? (of |any )?(ai|artificial intelligence|machine learning)",
        ),
        (
            NAME,
            "(including those for|reserves? the rights? (of|to|for)) text and DATA MINING",
        ),
    ),
    # These patterns span the negated license name, which suppresses the match on the name itself.
    "disclaimed": (
        (
            HINT,
            f"(not|no longer) (licens|releas|distribut)ED UNDER the( [^ ]+){{1,4}}? {_LICENCE}",
        ),
        (HINT, f"(not |in)COMPATIBLE with the( [^ ]+){{1,4}}? {_LICENCE}"),
    ),
}

SIGNATURES = BASE_SIGNATURES + tuple(
    Signature(label, strength, pattern)
    for family in (
        _GNU_LICENSES,
        _CREATIVE_COMMONS_LICENSES,
        _PERMISSIVE_LICENSES,
        _RECIPROCAL_LICENSES,
        _DATA_AND_MODEL_LICENSES,
        _RESTRICTED_LICENSES,
    )
    for label, patterns in family.items()
    for strength, pattern in patterns
)
