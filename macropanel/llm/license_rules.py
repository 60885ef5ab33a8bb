"""Detection rules for common software, data and content licences.

A pattern is a regular expression over normalised text: lower-case words separated by single
spaces, so ``GPL-2.0+`` becomes ``gpl 2 0``. Patterns match whole words. Each pattern prefixes one
literal word with ``#`` to mark it as the rule's keyword. The keyword must appear in every match
and should be the pattern's rarest word.
"""

import re
from dataclasses import dataclass

KEYWORD_MARKER = "#"

# Rule kinds in descending priority order, with the confidence assigned to a match of each.
GUARD = "guard"
TAG = "tag"
WORDING = "wording"
VERSION = "version"
NAME = "name"
HINT = "hint"
CONFIDENCE = {GUARD: 0.0, TAG: 1.0, WORDING: 0.95, VERSION: 0.9, NAME: 0.75, HINT: 0.4}
PRIORITY = {kind: -rank for rank, kind in enumerate(CONFIDENCE)}


@dataclass(frozen=True)
class Rule:
    """A licence detection rule. ``label`` is None only for guard rules."""

    kind: str
    label: str | None
    pattern: str

    @property
    def keyword(self) -> str:
        keywords = re.findall(rf"{KEYWORD_MARKER}(\w*)", self.pattern)
        if len(keywords) != 1 or not keywords[0]:
            raise ValueError(
                f"{self.pattern!r} must mark exactly one word as its keyword"
            )
        return keywords[0]


def _build_rules(kind: str, *labelled_patterns: tuple[str | None, str]) -> list[Rule]:
    return [Rule(kind, label, pattern) for label, pattern in labelled_patterns]


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(version |ver |v |v)?"
_LICENSED_UNDER = "(licen[cs]ed|released|distributed|available|published) under (the terms of )?(the |an? )?"
_GPL = f"(?<!lesser )(?<!library )(?<!affero )general #public {_LICENSE}"
_FSF = f"({_LICENSE} )?(a?l?gpl )?(as published by the free software foundation (either )?)?"
_SPDX = f"#spdx {_LICENSE} identifier"
_SPDX_SECOND = f"{_LICENSE} #identifier( (?!or |and )[^ ]+){{1,8}}( or later)? (or|and)"
_ANY_FEE_CLAUSE = (
    "distribute this software for any purpose with or without fee is #hereby granted"
)
_COMPLIANCE_CLAUSE = f"the {_LICENSE} you may not use this file except in #compliance"
_ENDORSEMENT_CLAUSE = (
    "be used to #endorse or promote products derived from this software"
)
_USAGE_VERBS = "(use|copy|modify|distribute|redistribute|reproduce)"
_CC = "creative #commons attribution"
_CC_DE = "creative #commons (lizenz )?namensnennung"
_CC_ES = "creative #commons (atribución|reconocimiento)"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"

# The most common licence names, each matched in exactly one spelling.
PLAIN_NAME_RULES = _build_rules(
    NAME,
    ("gpl", "#gnu general public license"),
    ("apache", "#apache license"),
    ("cc-by", "#cc by"),
    ("mit", "#mit license"),
)

# Suppress false positives: negations, everyday phrases that resemble a licence name, and passages
# of one licence that resemble another.
_GUARD_RULES = _build_rules(
    GUARD,
    (None, "(not|never|no longer) (yet )?in the #public domain"),
    (None, "#public domain (names?|registry|registrar|suffix)"),
    (None, "#cc by (e ?mail|mistake|accident|default|post|fax)"),
    (None, f"(not|no longer) {_LICENSED_UNDER}#mit( {_LICENSE})?"),
    (None, f"(not|no longer) {_LICENSED_UNDER}#apache"),
    (None, f"(not|no longer) {_LICENSED_UNDER}#gpl"),
    (
        None,
        f"(not|no longer) {_LICENSED_UNDER}#gnu (lesser |affero )?(general public {_LICENSE}|a?l?gpl)",
    ),
    (None, f"(not|no longer) {_LICENSED_UNDER}#bsd"),
    (None, f"(not|no longer) {_LICENSED_UNDER}#cc by"),
    (None, f"(not|no longer) {_LICENSED_UNDER}creative #commons"),
    (None, "#gpl (in)?compatib(le|ility)"),
    (None, "(au|carburant|gaz|gas|impianto|voiture) #gpl"),
    (None, "#mit (media lab|press|sloan|campus)"),
    (None, "section [0-9]+ of the gnu #gpl [0-9]+(?! 0)"),
    (
        None,
        f"{_ENDORSEMENT_CLAUSE} without specific prior written permission [0-9]+ this package",
    ),
)

# Passages in a licence's full text that refer to other terms without granting them.
_CROSS_REFERENCE_RULES = _build_rules(
    GUARD,
    (None, f"you legal #permission to {_USAGE_VERBS}"),
    (
        None,
        "#permission is granted to copy distribute and or modify this document under",
    ),
    (None, "your modifications in the #public domain or otherwise"),
    (
        None,
        f"(covered by|use) the gnu (lesser|library) general #public {_LICENSE} instead",
    ),
    (None, "why not #lgpl"),
    (None, f"13 use with the gnu #affero general public {_LICENSE}"),
    (
        None,
        f"of the gnu #affero general public {_LICENSE} (into a single combined|section 13)",
    ),
    (None, f"secondary {_LICENSE} means either the #gnu general public {_LICENSE}"),
    (
        None,
        f"2 0 the gnu lesser general public {_LICENSE} version 2 1 the gnu #affero general",
    ),
    (
        None,
        f"(it complements|free software {_LICENSE} such as) the #gnu general public",
    ),
    (None, "#cc by sa means the creative commons attribution"),
    (None, "in the site under #cc by sa on the same site"),
    (None, "creative #commons corporation"),
)

# Common SPDX identifiers in normalised form, keyed by label.
_SPDX_NAMES = {
    "0bsd": "0bsd",
    "agpl-3.0": "agpl 3 0",
    "apache-2.0": "apache 2 0",
    "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause",
    "bsl-1.0": "bsl 1 0",
    "cc0": "cc0 1 0",
    "epl-2.0": "epl 2 0",
    "gpl-2.0": "gpl 2 0",
    "gpl-3.0": "gpl 3 0",
    "isc": "isc",
    "lgpl-2.1": "lgpl 2 1",
    "lgpl-3.0": "lgpl 3 0",
    "mit": "mit",
    "mit-0": "mit 0",
    "mpl-2.0": "mpl 2 0",
    "unlicense": "unlicense",
    "zlib": "zlib",
}

# Machine-readable SPDX identifiers and licence URLs.
_TAG_RULES = _build_rules(
    TAG,
    *((label, f"{_SPDX} {name}") for label, name in _SPDX_NAMES.items()),
    *((label, f"{_SPDX_SECOND} {name}") for label, name in _SPDX_NAMES.items()),
    ("cc-by", "#creativecommons org licenses by"),
    ("cc-by-nc", "#creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "#creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "#creativecommons org licenses by nc sa"),
    ("cc-by-nd", "#creativecommons org licenses by nd"),
    ("cc-by-sa", "#creativecommons org licenses by sa"),
    ("cc0", "#creativecommons org publicdomain zero"),
    ("public-domain", "#creativecommons org (publicdomain mark|licenses publicdomain)"),
    ("apache-2.0", "#apache org licenses license 2 0"),
    ("agpl-3.0", "#gnu org licenses agpl( 3 0)?"),
    ("gfdl", "#gnu org (licenses|copyleft) fdl"),
    ("gpl-2.0", "#gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "#gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "#gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "#gnu org licenses lgpl 3 0"),
    ("bsd-2-clause", "#opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "#opensource org licenses? bsd 3 clause"),
    ("isc", "#opensource org licenses? isc"),
    ("mit", "#opensource org licenses? mit"),
    ("bsl-1.0", "#boost org license 1 0"),
    ("epl-1.0", "#eclipse org legal epl v10"),
    ("epl-2.0", "#eclipse org legal epl (2 0|v20)"),
    ("mpl-2.0", "#mozilla org (en us )?mpl 2 0"),
    ("odbl", "#opendatacommons org licenses odbl"),
    ("odc-by", "#opendatacommons org licenses by"),
    ("pddl", "#opendatacommons org licenses pddl"),
    ("ofl", "scripts sil org #ofl"),
    ("ogl-uk", "#nationalarchives gov uk doc open government licence"),
    ("unicode", "#unicode org (copyright|terms of use|license)"),
    ("unlicense", "#unlicense org"),
)

# Phrases from the licence texts and from standard notices.
_WORDING_RULES = _build_rules(
    WORDING,
    (
        "mit",
        "permission is #hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "to deal in the software without #restriction including without limitation",
    ),
    ("mit", "shall be included in all copies or substantial #portions of the software"),
    (
        "mit-modern",
        "#hereby granted without written agreement and without license or royalty fees",
    ),
    ("isc", f"{_ANY_FEE_CLAUSE} provided"),
    ("0bsd", f"{_ANY_FEE_CLAUSE} the software is provided"),
    (
        "hpnd",
        "and its documentation for any purpose and without fee is #hereby granted",
    ),
    (
        "hpnd-sell",
        "sell this software and its documentation for any purpose is #hereby granted",
    ),
    (
        "bsd",
        "#redistribution and use in source and binary forms with or without modification",
    ),
    ("bsd", "#redistribution and use in source and binary forms (are|is) permitted"),
    ("bsd", "#redistributions of source code must retain the above copyright notice"),
    (
        "bsd",
        "#redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-2-clause",
        "other #materials provided with the distribution this software is provided",
    ),
    ("bsd-3-clause", _ENDORSEMENT_CLAUSE),
    (
        "bsd-4-clause",
        "all advertising materials #mentioning features or use of this software",
    ),
    ("apache-2.0", f"apache {_LICENSE} {_VERSION_PREFIX}2 0 {_COMPLIANCE_CLAUSE}"),
    (
        "apache-2.0",
        "to the #apache software foundation asf under one or more contributor",
    ),
    ("apache-2.0", "terms and conditions for use #reproduction and distribution"),
    ("apache-1.1", "this product includes software developed by the #apache group"),
    (
        "agpl-3.0",
        "to ensure #cooperation with the community in the case of network server",
    ),
    (
        "gpl-3.0",
        f"a free #copyleft {_LICENSE} for software and other kinds of works(?! specif)",
    ),
    ("gfdl", "with no #invariant sections (with )?no front cover texts"),
    ("mpl-1.1", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1 {_COMPLIANCE_CLAUSE}"),
    ("mpl-2.0", "if a copy of the #mpl was not distributed with this file"),
    ("mpl-2.0", "this source code form is #incompatible with secondary licenses"),
    ("cddl", "include this #cddl header in each file"),
    (
        "artistic-1.0",
        "maintains some semblance of #artistic control over the development of the",
    ),
    (
        "artistic-2.0",
        "holder maintains some #artistic control over the development of that",
    ),
    ("zlib", "the origin of this software must not be #misrepresented"),
    ("zlib", "altered source versions must be #plainly marked as such"),
    (
        "bsl-1.0",
        "#hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("ncsa", "to deal with the software without #restriction"),
    ("postgresql", "without fee and without a written agreement is #hereby granted"),
    (
        "tcl",
        f"#hereby grant permission to use copy modify distribute and {_LICENSE} this software",
    ),
    ("unicode", "to any person obtaining a copy of the #unicode data files"),
    ("ijg", "based in part on the work of the independent #jpeg group"),
    ("openssl", "this product includes software developed by the #openssl project"),
    ("json", "the software shall be used for good not #evil"),
    ("beerware", "you think this stuff is worth it you can buy me a #beer in return"),
    (
        "fsfap",
        "are permitted in any medium without #royalty provided the copyright notice",
    ),
    ("fsful", "gives #unlimited permission to copy (and or )?distribute"),
    (
        "latex2e",
        "permission is granted to make and distribute #verbatim copies of this manual",
    ),
    ("opl", "the open #publication works may be reproduced and distributed"),
    (
        "bitstream-vera",
        "to any person obtaining a copy of the #fonts accompanying this",
    ),
    ("ofl", "neither the #font software nor any of its individual components"),
    ("unlicense", "free and #unencumbered software released into the public domain"),
    (
        "cc0",
        "(waived|dedicated) all copyright and related (or|and) #neighboring rights",
    ),
    ("public-domain", "the authors? #disclaims copyright to this source code"),
    (
        "public-domain",
        "#hereby (place|release|dedicate)[sd]? (this work )?(in|to|into) the public",
    ),
    (
        "public-domain",
        "dedicates? any and all #copyright interest in this (code|work) to the",
    ),
    ("public-domain", "is not subject to #copyright in any jurisdiction"),
    (
        "us-government",
        "the (u ?s|united states) government and is not subject to #copyright",
    ),
    (
        "proprietary",
        "no part of this (book|publication|work|document|site) may be #reproduced",
    ),
    ("proprietary", "may not be published broadcast rewritten or #redistributed"),
    (
        "proprietary",
        "unauthori[sz]ed (copying|reproduction) is (strictly )?#prohibited",
    ),
    ("proprietary", "copying of this file via any medium is strictly #prohibited"),
    (
        "proprietary",
        "may not be #reproduced (in any form )?without (prior )?(written )?permission",
    ),
    (
        "no-ai-training",
        "may not be used (for|to) train(ing)? (of )?(any )?(generative )?#ai",
    ),
    (
        "no-ai-training",
        "may not be used (for|to) train(ing)? (of )?#artificial intelligence",
    ),
    ("no-ai-training", "reserved including those for text and data #mining"),
)

# Licence names that specify a version or variant.
_VERSION_RULES = _build_rules(
    VERSION,
    ("gpl-1.0", f"(gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}1"),
    ("gpl-2.0", f"(gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}2"),
    ("gpl-2.0", f"version 2( 0)? of the gnu {_GPL}"),
    ("gpl-2.0", f"(gnu )?#gpl {_VERSION_PREFIX}2"),
    ("gpl-2.0", "#gplv2"),
    ("gpl-2.0", "#gpl2"),
    ("gpl-3.0", f"(gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}3"),
    ("gpl-3.0", f"version 3( 0)? of the gnu {_GPL}"),
    ("gpl-3.0", f"(gnu )?#gpl {_VERSION_PREFIX}3"),
    ("gpl-3.0", "#gplv3"),
    ("gpl-3.0", "#gpl3"),
    ("lgpl-2.0", f"(gnu )?(library|lesser) general #public {_FSF}{_VERSION_PREFIX}2"),
    ("lgpl-2.0", f"#lgpl {_VERSION_PREFIX}2"),
    ("lgpl-2.0", "#lgplv2"),
    ("lgpl-2.1", f"(gnu )?lesser general #public {_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", f"#lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "#lgplv2 1"),
    ("lgpl-3.0", f"(gnu )?lesser general #public {_FSF}{_VERSION_PREFIX}3"),
    ("lgpl-3.0", f"#lgpl {_VERSION_PREFIX}3"),
    ("lgpl-3.0", "#lgplv3"),
    ("agpl-3.0", f"(gnu )?#affero general public {_FSF}{_VERSION_PREFIX}3"),
    ("agpl-3.0", f"(gnu )?#affero gpl {_VERSION_PREFIX}3"),
    ("agpl-3.0", f"#agpl {_VERSION_PREFIX}3"),
    ("agpl-3.0", "#agplv3"),
    ("gfdl-1.2", f"#gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", f"#gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("apache-1.1", f"#apache (software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2.0", f"#apache (software |public )?{_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("apache-2.0", f"#apache {_VERSION_PREFIX}2( 0)? licen[cs]ed?"),
    (
        "apache-2.0",
        f"({_LICENSED_UNDER}|{_LICENSE} |or )#apache {_VERSION_PREFIX}2( 0)?",
    ),
    ("bsd-2-clause", "#bsd (2|two) clause"),
    ("bsd-2-clause", "((2|two) clause|simplified) #bsd"),
    ("bsd-2-clause", f"#freebsd {_LICENSE}"),
    ("bsd-3-clause", "#bsd (3|three) clause"),
    ("bsd-3-clause", "(3|three) clause #bsd"),
    ("bsd-3-clause", f"(new|modified|revised) #bsd {_LICENSE}"),
    ("bsd-4-clause", "#bsd (4|four) clause"),
    ("bsd-4-clause", f"((4|four) clause|original) #bsd {_LICENSE}"),
    ("0bsd", "#bsd zero clause"),
    ("0bsd", "zero clause #bsd"),
    ("mit-0", f"#mit (no attribution|0 {_LICENSE})"),
    ("mpl-1.1", f"#mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", f"#mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"#mozilla public {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("mpl-2.0", f"#mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", f"#eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-1.0", f"({_LICENSED_UNDER}|{_LICENSE} )#epl {_VERSION_PREFIX}1 0"),
    ("epl-2.0", f"#eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-2.0", f"({_LICENSED_UNDER}|{_LICENSE} )#epl {_VERSION_PREFIX}2 0"),
    ("eupl-1.1", f"#eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", f"#eupl {_VERSION_PREFIX}1 2"),
    ("cddl-1.0", f"#cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", f"#cddl {_VERSION_PREFIX}1 1"),
    ("artistic-1.0", f"#artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", f"#artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("afl-3.0", f"#academic free {_LICENSE} (afl )?{_VERSION_PREFIX}3 0"),
    ("osl-3.0", f"open #software {_LICENSE} (osl )?{_VERSION_PREFIX}3 0"),
    ("ofl-1.1", f"open #font {_LICENSE} (ofl )?{_VERSION_PREFIX}1 1"),
    ("ofl-1.1", f"#ofl {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        f"#latex project public {_LICENSE} (either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("psf-2.0", f"#python software foundation {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("psf-2.0", f"#psf {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("elastic-2.0", f"#elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("busl-1.1", f"#busl {_VERSION_PREFIX}1 1"),
    ("cecill-b", "#cecill b"),
    ("cecill-c", "#cecill c"),
    ("cdla-permissive", "#cdla permissive"),
    ("cdla-sharing", "#cdla sharing"),
)

_NAME_RULES = _build_rules(
    NAME,
    ("gpl", f"(gnu )?{_GPL}"),
    ("gpl", f"#gnu (gpl|public {_LICENSE})"),
    ("gpl", f"{_LICENSED_UNDER}#gpl"),
    ("gpl", "licence publique g[ée]n[ée]rale #gnu"),
    ("gpl", "licencia p[úu]blica general (de )?#gnu"),
    ("lgpl", f"(gnu )?(lesser|library) (gnu )?general #public {_LICENSE}"),
    ("lgpl", f"({_LICENSED_UNDER}|gnu )#lgpl"),
    ("lgpl", "(gnu )?lesser #gpl"),
    ("agpl", f"(gnu )?#affero (gnu )?(general public {_LICENSE}|gpl)"),
    ("agpl", f"({_LICENSED_UNDER}|gnu )#agpl"),
    ("gfdl", f"#gnu (free documentation {_LICENSE}|fdl)"),
    ("gfdl", "#gnu lizenz für freie dokumentation"),
    ("apache", "#apache (software |public )?(licen[cs]ed?|lizenz)"),
    ("apache", "(licence|licencia|licenza|licença) #apache"),
    ("mit", "#mit (x11 |expat |style )?licen[cs]ed?"),
    (
        "mit",
        f"({_LICENSED_UNDER}|{_LICENSE} |licencia |licenza |licença )#mit( {_LICENSE})?",
    ),
    ("mit", "(der|die) #mit lizenz"),
    ("mit", f"#expat {_LICENSE}"),
    ("x11", f"#x11 {_LICENSE}"),
    ("isc", "#isc licen[cs]ed?"),
    ("bsd", "#bsd (style |like |type )?(licen[cs]ed?|lizenz)"),
    ("bsd", f"({_LICENSED_UNDER}|{_LICENSE} )#bsd( {_LICENSE})?"),
    ("mpl", f"#mozilla public {_LICENSE}"),
    ("epl", f"#eclipse public {_LICENSE}"),
    ("edl", f"#eclipse distribution {_LICENSE}"),
    ("eupl", f"european union #public {_LICENSE}"),
    ("cpl", f"common #public {_LICENSE}"),
    ("cpal", f"common #public attribution {_LICENSE}"),
    ("cddl", f"common development and #distribution {_LICENSE}"),
    ("ms-pl", f"microsoft #public {_LICENSE}"),
    ("ms-rl", f"microsoft #reciprocal {_LICENSE}"),
    ("apsl", f"apple #public source {_LICENSE}"),
    ("ipl", f"ibm #public {_LICENSE}"),
    ("qpl", f"q #public {_LICENSE}"),
    ("zpl", f"zope #public {_LICENSE}"),
    ("sspl", f"server side #public {_LICENSE}"),
    ("openldap", f"openldap #public {_LICENSE}"),
    ("lppl", f"#latex project public {_LICENSE}"),
    ("afl", f"#academic free {_LICENSE}"),
    ("ecl", f"#educational community {_LICENSE}"),
    ("upl", f"universal #permissive {_LICENSE}"),
    ("mulanpsl", f"mulan #permissive software {_LICENSE}"),
    ("artistic", f"({_LICENSED_UNDER}|perl )#artistic {_LICENSE}"),
    ("artistic", "under the same terms as #perl itself"),
    ("bsl-1.0", f"#boost software {_LICENSE}"),
    ("busl", f"business #source {_LICENSE}"),
    ("ncsa", f"#ncsa open source {_LICENSE}"),
    ("psf", f"#python software foundation {_LICENSE}"),
    ("cnri-python", f"#cnri (s python 1 6|python|open source) {_LICENSE}"),
    ("php", f"#php {_LICENSE}"),
    ("ruby", f"#ruby (s )?{_LICENSE}"),
    ("postgresql", f"#postgresql {_LICENSE}"),
    ("openssl", f"#openssl {_LICENSE}"),
    ("zlib", f"#zlib (libpng )?{_LICENSE}"),
    ("unicode", f"#unicode (inc |data files and software )?{_LICENSE}"),
    ("w3c", f"#w3c (software |document )(and document |notice and )?{_LICENSE}"),
    ("sleepycat", f"#sleepycat {_LICENSE}"),
    ("blueoak", f"blue #oak model {_LICENSE}"),
    ("elastic", f"#elastic {_LICENSE}"),
    ("polyform-nc", f"#polyform {_NC}"),
    ("commons-clause", f"#commons clause ({_LICENSE} )?(condition|restriction)"),
    ("ofl", f"(sil )?open #font {_LICENSE}"),
    ("opl", f"open #publication {_LICENSE}"),
    ("unlicense", "the #unlicense"),
    ("cc-by-sa", "#cc by sa"),
    ("cc-by-nd", "#cc by nd"),
    ("cc-by-nc", "#cc by nc"),
    ("cc-by-nc-sa", "#cc by nc sa"),
    ("cc-by-nc-nd", "#cc by nc nd"),
    ("cc-by", _CC),
    ("cc-by-sa", f"{_CC} {_SA}"),
    ("cc-by-nd", f"{_CC} {_ND}"),
    ("cc-by-nc", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}"),
    ("cc-by", _CC_DE),
    ("cc-by-sa", f"{_CC_DE} weitergabe unter gleichen"),
    ("cc-by-nd", f"{_CC_DE} keine ?bearbeitung(en)?"),
    ("cc-by-nc", f"{_CC_DE} nicht ?kommerziell"),
    ("cc-by-nc-sa", f"{_CC_DE} nicht ?kommerziell weitergabe unter gleichen"),
    ("cc-by-nc-nd", f"{_CC_DE} nicht ?kommerziell keine ?bearbeitung(en)?"),
    ("cc-by-sa", f"{_CC} partage (dans les mêmes conditions|à l.identique)"),
    ("cc-by-nd", f"{_CC} pas de modifications?"),
    ("cc-by-nc", f"{_CC} pas d.utilisation commerciale"),
    ("cc-by-nc-sa", f"{_CC} pas d.utilisation commerciale partage"),
    ("cc-by-nc-nd", f"{_CC} pas d.utilisation commerciale pas de modifications?"),
    ("cc-by", _CC_ES),
    ("cc-by-sa", f"{_CC_ES} compartir ?igual"),
    ("cc-by-nd", f"{_CC_ES} sin ?(obra ?)?derivadas?"),
    ("cc-by-nc", f"{_CC_ES} no ?comercial"),
    ("cc-by-nc-sa", f"{_CC_ES} no ?comercial compartir ?igual"),
    ("cc-by-nc-nd", f"{_CC_ES} no ?comercial sin ?(obra ?)?derivadas?"),
    ("cc0", "creative #commons (zero|cc0|public domain dedication)"),
    ("cc0", f"#cc0 (1 0|{_LICENSE})( universal)?( public domain dedication)?"),
    ("cc0", "#cc zero"),
    ("odbl", f"open #database {_LICENSE}"),
    ("odc-by", f"open data #commons attribution {_LICENSE}"),
    ("pddl", f"#public domain dedication (and )?{_LICENSE}"),
    ("cdla", f"#community data {_LICENSE} agreement"),
    ("ogl", f"open #government {_LICENSE}"),
    ("ogl-canada", f"open #government {_LICENSE} canada"),
    ("etalab", "licence #ouverte"),
    ("dl-de", "#datenlizenz deutschland"),
    ("dl-de-zero", "#datenlizenz deutschland zero"),
    ("free-art", "licence art #libre"),
    ("public-domain", "(released|placed|dedicated) (in|to|into) the #public domain"),
    (
        "public-domain",
        "this (work|file|code|software|image|text) is in the #public domain",
    ),
    ("public-domain", "#public domain mark"),
    ("all-rights-reserved", "all rights (are )?#reserved"),
    ("all-rights-reserved", "alle rechte #vorbehalten"),
    ("all-rights-reserved", "tous #droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "todos (los derechos|os direitos) #reservados"),
    ("all-rights-reserved", "tutti i diritti (sono )?#riservati"),
    ("all-rights-reserved", "alle rechten #voorbehouden"),
    ("all-rights-reserved", "wszelkie prawa #zastrzeżone"),
    ("all-rights-reserved", "все права #защищены"),
    ("proprietary", "#proprietary and confidential"),
    ("proprietary", "confidential and #proprietary"),
    ("proprietary", f"end user {_LICENSE} #agreement"),
)

# Low-confidence matches: bare abbreviations and statements that name no known licence.
_HINT_RULES = _build_rules(
    HINT,
    ("gpl", "#gpl"),
    ("lgpl", "#lgpl"),
    ("agpl", "#agpl"),
    ("gfdl", "#gfdl"),
    ("eupl", "#eupl"),
    ("cddl", "#cddl"),
    ("cecill", "#cecill"),
    ("odbl", "#odbl"),
    ("cc0", "#cc0"),
    ("wtfpl", "#wtfpl"),
    ("openrail", "#openrail"),
    ("creative-commons", "creative #commons"),
    ("creative-commons", "some rights #reserved"),
    ("public-domain", "in the #public domain"),
    (
        "permissive",
        f"#permission is (hereby )?granted (to anyone )?to (freely )?{_USAGE_VERBS}",
    ),
    (
        "permissive",
        f"#permission to {_USAGE_VERBS} {_USAGE_VERBS} (and |or |and or )?{_USAGE_VERBS}",
    ),
    (
        "non-commercial",
        "for (personal (and |or )?)?non #commercial (use|purposes) only",
    ),
    ("non-commercial", "not for #commercial use"),
    ("copyright", "#copyright (c |© ?)?(19|20)[0-9][0-9]"),
    ("copyright", "crown #copyright"),
    ("other", "#licensed under (the terms of )?the( [^ ]+){1,4}? license"),
)

RULES = (
    *PLAIN_NAME_RULES,
    *_GUARD_RULES,
    *_CROSS_REFERENCE_RULES,
    *_TAG_RULES,
    *_WORDING_RULES,
    *_VERSION_RULES,
    *_NAME_RULES,
    *_HINT_RULES,
)
