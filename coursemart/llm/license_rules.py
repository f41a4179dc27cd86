"""Licence detection signatures, in priority order.

Each signature is a (label, keyword, regex) tuple. The regex is matched on word boundaries against
text normalized to lowercase words separated by single spaces, so 'GPL-2.0+' becomes 'gpl 2 0'.
The keyword is a prefilter: the regex only runs on texts that contain it, so every match must
include it as a whole word.
"""

from typing import NamedTuple

_VERSION = r"(?:version |ver |v ?)?"
_LICENSE = r"licen[cs]e"
_SPDX = "spdx license identifier"
_GPL = rf"general public {_LICENSE}"
_PUBLISHED = r"(?:as published by the free software foundation (?:either )?)?"
_CC_ATTRIBUTION = "creative commons attribution"
_NC = r"non ?commercial"
_SA = r"share ?alike"
_ND = r"no ?deriv(?:s|atives|ative works)"

# Phrases that negate a licence or add restrictions or exceptions to it.
NEGATIONS = [
    (
        "unlicensed",
        "licensed",
        r"(?:not|no longer) licensed under (?:the |an? )?(?:gnu )?\S+",
    ),
    (
        "unlicensed",
        "released",
        r"(?:not|no longer) released under (?:the |an? )?(?:gnu )?\S+",
    ),
    ("unlicensed", "granted", rf"no {_LICENSE} is (?:hereby )?granted"),
    ("proprietary", "domain", r"(?:is|are) not (?:in|part of) the public domain"),
    ("proprietary", "source", r"(?:is|are) not open source"),
    (
        "commons-clause",
        "clause",
        rf"commons clause (?:{_LICENSE} )?(?:condition|restriction)",
    ),
    ("json", "evil", r"software shall be used for good not evil"),
    (
        "no-ai-training",
        "train",
        r"(?:may|must|shall) not be used to train (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        r"rights (?:are )?reserved including (?:\S+ ){0,3}data mining",
    ),
    (
        "classpath-exception",
        "classpath",
        r"(?:with|subject to) (?:the )?classpath exception",
    ),
    ("llvm-exception", "llvm", r"with (?:the )?llvm exceptions?"),
    ("gcc-exception", "gcc", r"gcc runtime library exception"),
    ("font-exception", "font", r"with (?:the )?font exception"),
    ("autoconf-exception", "autoconf", r"autoconf (?:configure script )?exception"),
    ("bison-exception", "bison", r"part or all of the bison parser skeleton"),
    ("syscall-exception", "syscall", r"with linux syscall note"),
]

# Machine-readable SPDX identifiers.
SPDX_TAGS = [
    ("0bsd", "spdx", rf"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", rf"{_SPDX} agpl 3 0"),
    ("apache-1.1", "spdx", rf"{_SPDX} apache 1 1"),
    ("apache-2.0", "spdx", rf"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", rf"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", rf"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", rf"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", rf"{_SPDX} bsd 4 clause"),
    ("bsl-1.0", "spdx", rf"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", rf"{_SPDX} busl 1 1"),
    ("cc0", "spdx", rf"{_SPDX} cc0 1 0"),
    ("cddl", "spdx", rf"{_SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx", rf"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx", rf"{_SPDX} epl 2 0"),
    ("eupl", "spdx", rf"{_SPDX} eupl 1 [012]"),
    ("gpl-2.0", "spdx", rf"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx", rf"{_SPDX} gpl 3 0"),
    ("isc", "spdx", rf"{_SPDX} isc"),
    ("lgpl-2.0", "spdx", rf"{_SPDX} lgpl 2 0"),
    ("lgpl-2.1", "spdx", rf"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", rf"{_SPDX} lgpl 3 0"),
    ("mit-0", "spdx", rf"{_SPDX} mit 0"),
    ("mit", "spdx", rf"{_SPDX} mit"),
    ("mpl-1.1", "spdx", rf"{_SPDX} mpl 1 1"),
    ("mpl-2.0", "spdx", rf"{_SPDX} mpl 2 0"),
    ("ms-pl", "spdx", rf"{_SPDX} ms pl"),
    ("ofl", "spdx", rf"{_SPDX} ofl 1 [01]"),
    ("postgresql", "spdx", rf"{_SPDX} postgresql"),
    ("unlicense", "spdx", rf"{_SPDX} unlicense"),
    ("zlib", "spdx", rf"{_SPDX} zlib"),
    ("custom", "licenseref", rf"{_SPDX} licenseref \S+"),
]

# Excerpts from licence texts.
CLAUSES = [
    (
        "mit",
        "hereby",
        r"permission is hereby granted free of charge to any person obtaining",
    ),
    (
        "mit",
        "substantial",
        r"shall be included in all copies or substantial portions of the \S+",
    ),
    (
        "ofl",
        "font",
        r"granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "bsl-1.0",
        "organization",
        r"free of charge to any person or organization obtaining a copy",
    ),
    ("ncsa", "restriction", r"to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        r"the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        r"distribute this software for any purpose with or without fee is hereby \S+",
    ),
    (
        "hpnd",
        "fee",
        r"software and its documentation for any purpose and without fee is hereby",
    ),
    (
        "postgresql",
        "fee",
        r"for any purpose without fee and without a written agreement",
    ),
    (
        "bsd-4-clause",
        "advertising",
        r"all advertising materials mentioning features or use of",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"used to endorse or promote products derived from this software",
    ),
    (
        "bsd",
        "binary",
        r"redistribution and use in source and binary forms with or without \S+",
    ),
    (
        "apache-2.0",
        "compliance",
        r"you may not use this file except in compliance with the \S+",
    ),
    (
        "apache-2.0",
        "asf",
        r"licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        r"terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-3.0",
        "copyleft",
        r"is a free copyleft license for software and other kinds of works",
    ),
    (
        "gpl-2.0",
        "freedom",
        r"licenses for most software are designed to take away your freedom",
    ),
    (
        "agpl-3.0",
        "network",
        r"cooperation with the community in the case of network server \S+",
    ),
    ("gfdl", "invariant", r"with (?:no|the) invariant sections"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "secondary",
        r"source code form is incompatible with secondary licenses",
    ),
    (
        "zlib",
        "misrepresented",
        r"the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        r"free and unencumbered software released into the public \S+",
    ),
    ("cc0", "waived", r"waived all copyright and related or neighbou?ring rights"),
    ("openssl", "openssl", r"includes software developed by the openssl project"),
    ("php", "php", r"this product includes php software freely available from"),
    ("artistic", "perl", r"under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", r"under the same terms as ruby(?: itself)?"),
    ("beerware", "beer", r"you can buy (?:me|us) a beer in return"),
    ("blessing", "blessing", r"in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        r"are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        r"gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("unicode", "unicode", r"obtaining a copy of the unicode data files"),
    ("ijg", "jpeg", r"based in part on the work of the independent jpeg group"),
    ("ogl-uk", "sector", r"contains public sector information licensed under"),
    (
        "us-government",
        "government",
        r"work of the (?:u ?s|united states) (?:federal )?government",
    ),
    (
        "proprietary",
        "copying",
        r"unauthori[sz]ed copying (?:\S+ ){0,8}is (?:strictly )?prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        r"may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "sold", r"software is licensed not sold"),
]

# Licence URLs.
URLS = [
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("agpl", "agpl", r"gnu org licenses agpl"),
    ("lgpl", "lgpl", r"gnu org licenses (?:old licenses )?lgpl"),
    ("gpl-3.0", "gpl", r"gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gpl", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl", "gpl", r"gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "fdl", r"gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", r"opensource org licenses? mit"),
    ("isc", "opensource", r"opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", r"opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", r"mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", r"eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", r"boost org license 1 0"),
    ("ofl", "sil", r"scripts sil org ofl"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("wtfpl", "wtfpl", r"wtfpl net"),
    ("odbl", "odbl", r"opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", r"opendatacommons org licenses by"),
    ("pddl", "pddl", r"opendatacommons org licenses pddl"),
    ("lppl", "lppl", r"latex project org lppl"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc0", "publicdomain", r"creativecommons org publicdomain zero"),
    ("public-domain", "publicdomain", r"creativecommons org publicdomain mark"),
]

# Licence names that specify a version or variant.
VERSIONED_NAMES = [
    ("agpl-3.0", "affero", rf"affero {_GPL} {_PUBLISHED}{_VERSION}3"),
    ("agpl-3.0", "agpl", rf"agpl {_VERSION}3"),
    ("agpl-3.0", "agplv3", r"agplv3"),
    ("lgpl-3.0", "lesser", rf"lesser {_GPL} {_PUBLISHED}{_VERSION}3"),
    ("lgpl-2.1", "lesser", rf"lesser {_GPL} {_PUBLISHED}{_VERSION}2 1"),
    ("lgpl-2.0", "library", rf"library {_GPL} {_PUBLISHED}{_VERSION}2"),
    ("lgpl-3.0", "lgpl", rf"lgpl {_VERSION}3"),
    ("lgpl-2.1", "lgpl", rf"lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgplv3", r"lgplv3"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1"),
    ("gpl-3.0", "general", rf"{_GPL} {_PUBLISHED}{_VERSION}3"),
    ("gpl-2.0", "general", rf"{_GPL} {_PUBLISHED}{_VERSION}2"),
    ("gpl-1.0", "general", rf"{_GPL} {_PUBLISHED}(?:version |v ?)1"),
    ("gpl-3.0", "gnu", rf"version 3 of the gnu {_GPL}"),
    ("gpl-2.0", "gnu", rf"version 2 of the gnu {_GPL}"),
    ("gpl-3.0", "gpl", rf"gpl {_VERSION}3"),
    ("gpl-2.0", "gpl", rf"gpl {_VERSION}2"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    ("apache-2.0", "apache", rf"apache (?:software )?{_LICENSE} {_VERSION}2"),
    ("apache-1.1", "apache", rf"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", rf"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("mpl-2.0", "mozilla", rf"mozilla public {_LICENSE} {_VERSION}2"),
    ("mpl-1.1", "mozilla", rf"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mpl", rf"mpl {_VERSION}2 0"),
    ("epl-2.0", "eclipse", rf"eclipse public {_LICENSE} {_VERSION}2"),
    ("epl-1.0", "eclipse", rf"eclipse public {_LICENSE} {_VERSION}1"),
    (
        "bsd-4-clause",
        "bsd",
        rf"(?:bsd (?:4|four) clause|(?:4 clause|original) bsd {_LICENSE})",
    ),
    ("bsd-3-clause", "bsd", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", rf"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-2-clause", "bsd", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", "simplified", rf"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", rf"freebsd {_LICENSE}"),
    ("0bsd", "bsd", r"(?:bsd zero clause|zero clause bsd)"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("artistic-2.0", "artistic", rf"artistic {_LICENSE} {_VERSION}2"),
    ("bsl-1.0", "boost", rf"boost software {_LICENSE}"),
    ("busl-1.1", "business", rf"business source {_LICENSE}"),
    ("elastic-2.0", "elastic", rf"elastic {_LICENSE} {_VERSION}2"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    ("cc-by-nc-nd", "commons", rf"{_CC_ATTRIBUTION} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", rf"{_CC_ATTRIBUTION} {_NC} {_SA}"),
    ("cc-by-nc", "commons", rf"{_CC_ATTRIBUTION} {_NC}"),
    ("cc-by-nd", "commons", rf"{_CC_ATTRIBUTION} {_ND}"),
    ("cc-by-sa", "commons", rf"{_CC_ATTRIBUTION} {_SA}"),
    ("cc-by", "commons", _CC_ATTRIBUTION),
    ("cc-by-nc-nd", "cc", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa"),
    ("cc-by-nc", "cc", r"cc by nc"),
    ("cc-by-nd", "cc", r"cc by nd"),
    ("cc-by-sa", "cc", r"cc by sa"),
    ("cc-by", "cc", rf"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-sa", "weitergabe", r"namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-nc", "namensnennung", r"namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "partage", r"attribution partage dans les m\Smes conditions"),
    ("cc-by-nc", "commerciale", r"attribution pas d.utilisation commerciale"),
    ("cc-by-sa", "compartirigual", r"(?:atribuci\Sn|reconocimiento) compartirigual"),
    ("cc-by-nc", "nocomercial", r"(?:atribuci\Sn|reconocimiento) nocomercial"),
    ("cc0", "cc0", rf"cc0 (?:1 0|{_LICENSE}|public domain)"),
    ("cc0", "commons", r"creative commons (?:zero|cc0)"),
    (
        "cdla-permissive",
        "permissive",
        rf"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        rf"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", r"polyform noncommercial"),
    ("polyform-shield", "polyform", r"polyform shield"),
]

# Names of licences and licence families.
NAMES = [
    ("agpl", "affero", rf"affero (?:{_GPL}|gpl)"),
    ("lgpl", "lesser", rf"lesser (?:gnu )?(?:{_GPL}|gpl)"),
    ("lgpl", "library", rf"library {_GPL}"),
    ("gfdl", "documentation", rf"free documentation {_LICENSE}"),
    ("afl", "academic", rf"academic free {_LICENSE}"),
    ("apsl", "apple", rf"apple public source {_LICENSE}"),
    ("artistic", "artistic", rf"(?:perl|under the|clarified) artistic {_LICENSE}"),
    ("blueoak", "oak", rf"blue oak model {_LICENSE}"),
    ("bsd", "bsd", rf"bsd (?:style |like )?{_LICENSE}d?"),
    ("cddl", "development", rf"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", rf"(?:cecill {_LICENSE}|{_LICENSE} cecill)"),
    ("cpal", "attribution", rf"common public attribution {_LICENSE}"),
    ("cpl", "common", rf"common public {_LICENSE}"),
    ("cpol", "project", rf"code project open {_LICENSE}"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("ecl", "educational", rf"educational community {_LICENSE}"),
    ("edl", "eclipse", rf"eclipse distribution {_LICENSE}"),
    ("epl", "eclipse", rf"eclipse public {_LICENSE}"),
    ("erlpl", "erlang", rf"erlang public {_LICENSE}"),
    ("etalab", "ouverte", r"licence ouverte"),
    ("eupl", "european", rf"european union public {_LICENSE}"),
    ("fal", "art", rf"(?:free art {_LICENSE}|licence art libre)"),
    ("fsl", "functional", rf"functional source {_LICENSE}"),
    ("ftl", "freetype", rf"freetype (?:project )?{_LICENSE}"),
    ("hippocratic", "hippocratic", rf"hippocratic {_LICENSE}"),
    ("icu", "icu", rf"icu {_LICENSE}"),
    ("ipl", "ibm", rf"ibm public {_LICENSE}"),
    ("isc", "isc", rf"isc {_LICENSE}d?"),
    ("libpng", "libpng", rf"libpng {_LICENSE}"),
    ("lpl", "lucent", rf"lucent public {_LICENSE}"),
    ("lppl", "latex", rf"latex project public {_LICENSE}"),
    ("mit", "expat", rf"expat {_LICENSE}"),
    ("mpl", "mozilla", rf"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", rf"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", rf"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl", "mulan", rf"mulan (?:psl|permissive software {_LICENSE})"),
    ("nasa", "nasa", r"nasa open source agreement"),
    ("ncsa", "ncsa", rf"ncsa (?:open source )?{_LICENSE}"),
    ("npl", "netscape", rf"netscape public {_LICENSE}"),
    ("odbl", "database", rf"open database {_LICENSE}"),
    ("odc-by", "commons", rf"open data commons attribution {_LICENSE}"),
    ("ofl", "font", rf"open font {_LICENSE}"),
    ("ogl-canada", "canada", rf"open government {_LICENSE} canada"),
    ("ogl-uk", "government", rf"open government {_LICENSE}"),
    ("oldap", "openldap", rf"openldap public {_LICENSE}"),
    ("openrail", "openrail", rf"openrail (?:m|{_LICENSE})"),
    ("openssl", "openssl", rf"openssl {_LICENSE}"),
    ("opl", "publication", rf"open publication {_LICENSE}"),
    ("osl", "software", rf"open software {_LICENSE}"),
    ("pddl", "dedication", rf"public domain dedication and {_LICENSE}"),
    ("php", "php", rf"php {_LICENSE}"),
    ("postgresql", "postgresql", rf"postgresql {_LICENSE}"),
    ("psf", "python", rf"python software foundation {_LICENSE}"),
    ("qpl", "q", rf"q public {_LICENSE}"),
    ("rpl", "reciprocal", rf"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", rf"ruby {_LICENSE}"),
    ("sleepycat", "sleepycat", rf"sleepycat (?:public )?{_LICENSE}"),
    ("spl", "sun", rf"sun public {_LICENSE}"),
    ("sspl", "server", rf"server side public {_LICENSE}"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("upl", "permissive", rf"universal permissive {_LICENSE}"),
    ("vim", "vim", rf"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        rf"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "want", rf"do what the \S+ you want to public {_LICENSE}"),
    ("wxwindows", "wxwindows", rf"wxwindows (?:library )?{_LICENSE}"),
    ("x11", "x11", rf"x11 {_LICENSE}"),
    ("zlib", "zlib", rf"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", rf"zope public {_LICENSE}"),
    ("mit", "licence", r"mit licence"),
    ("mit", "mit", rf"mit (?:style {_LICENSE}|licensed)"),
    ("apache", "apache", rf"apache (?:software {_LICENSE}|licence)"),
    ("gpl", "licence", r"general public licence"),
    ("gpl", "gpl", rf"(?:gnu gpl|under the gpl|gpl {_LICENSE}d?)"),
]

# Plain names of the three most common licences. Their labels are kept even for suppressed matches.
BASE_PHRASES = [
    ("mit", "license", "mit license"),
    ("apache", "license", "apache license"),
    ("gpl", "license", "general public license"),
]

# Rights notices that do not name a specific licence.
NOTICES = [
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("all-rights-reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", r"tous droits r\Sserv\Ss"),
    ("all-rights-reserved", "derechos", r"todos los derechos reservados"),
    ("all-rights-reserved", "direitos", r"todos os direitos reservados"),
    ("all-rights-reserved", "diritti", r"tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", r"alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", r"some rights reserved"),
    (
        "public-domain",
        "domain",
        r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", r"(?:is|are) in the public domain"),
    ("public-domain", "restrictions", r"no known copyright restrictions"),
    (
        "proprietary",
        "proprietary",
        r"proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", rf"end user {_LICENSE} agreement"),
    ("proprietary", "internal", r"for internal use only"),
    (
        "non-commercial",
        "only",
        rf"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("non-commercial", "commercial", r"not for commercial use"),
    ("research-only", "research", r"for (?:academic )?research (?:use|purposes) only"),
    ("dual-licensed", "dual", r"dual licen[cs]ed"),
    ("creative-commons", "commons", rf"creative commons {_LICENSE}"),
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", "©", r"© (?:19|20)\d\d"),
]


class Rule(NamedTuple):
    """A licence signature with its match confidence and a flag marking base phrases."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    base: bool = False


RULES = [
    Rule(*signature, confidence, signatures is BASE_PHRASES)
    for signatures, confidence in [
        (NEGATIONS, 0.8),
        (SPDX_TAGS, 1.0),
        (CLAUSES, 0.95),
        (URLS, 0.9),
        (VERSIONED_NAMES, 0.9),
        (NAMES, 0.75),
        (BASE_PHRASES, 0.75),
        (NOTICES, 0.5),
    ]
    for signature in signatures
]
