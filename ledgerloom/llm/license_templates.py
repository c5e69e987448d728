"""Templates for common licenses and license notices, written in the template markup of the SPDX license list."""

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern whose matches are tagged with ``label``. ``kind`` is a license's name, notice or full text."""

    label: str
    kind: str
    markup: str


def optional(markup: str) -> str:
    """Wrap markup in an optional region."""
    return f"<<beginOptional>>{markup}<<endOptional>>"


def replaceable(name: str, max_words: int) -> str:
    """Return a placeholder that matches any text of up to ``max_words`` words."""
    return f'<<var;name="{name}";words={max_words}>>'


def _build_gpl_templates(version: int) -> list[Template]:
    publisher = optional("as published by the Free Software Foundation")
    variants = (
        f"GNU General Public License {publisher} {optional('either')} version {version}",
        f"GNU General Public License v{version}",
        f"SPDX-License-Identifier: GPL-{version}.0",
    )
    return [Template(f"gpl-{version}.0", "notice", variant) for variant in variants]


def _build_creative_commons_templates(code: str, terms: str) -> list[Template]:
    variants = (f"CC BY-{code}", f"Creative Commons Attribution-{terms}")
    return [Template(f"cc-by-{code}", "notice", variant) for variant in variants]


_MIT_TEXT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of {replaceable("work", 12)}
    to deal in the {replaceable("work", 2)} without restriction, including without limitation the rights to use,
    copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the {replaceable("work", 2)}, and to
    permit persons to whom the {replaceable("work", 3)} furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the {optional("Software")}
"""
_ISC_TEXT = f"""
    Permission to use, copy, modify, and {optional("/or")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: {replaceable("bullet", 1)} Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. {replaceable("bullet", 1)}
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {replaceable("organization", 24)} be used to endorse or promote products derived from this software without
    specific prior written permission.
"""
_APACHE_NOTICE = f"""
    {optional("Licensed under the")} Apache License, {optional("Version")} 2.0
    {optional('(the "License"); you may not use this file except in compliance with the License.')}
"""

TEMPLATES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
    Template("mit", "text", _MIT_TEXT),
    Template("isc", "text", _ISC_TEXT),
    Template("bsd-2-clause", "text", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    Template("bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    Template(
        "unlicense",
        "text",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("mit", "notice", f"under the {optional('terms of the')} MIT License"),
    Template("mit", "notice", "SPDX-License-Identifier: MIT"),
    Template("apache-2.0", "notice", _APACHE_NOTICE),
    Template("apache-2.0", "notice", "SPDX-License-Identifier: Apache-2.0"),
    *_build_gpl_templates(2),
    *_build_gpl_templates(3),
    Template("lgpl", "notice", "GNU Lesser General Public License"),
    Template("agpl", "notice", "GNU Affero General Public License"),
    Template(
        "mpl-2.0", "notice", f"Mozilla Public License, {replaceable('version', 1)} 2.0"
    ),
    *_build_creative_commons_templates("sa", "ShareAlike"),
    *_build_creative_commons_templates("nc", "NonCommercial"),
    *_build_creative_commons_templates("nd", "NoDerivatives"),
    *_build_creative_commons_templates("nc-sa", "NonCommercial-ShareAlike"),
    *_build_creative_commons_templates("nc-nd", "NonCommercial-NoDerivatives"),
    Template("cc-by", "notice", "Creative Commons Attribution"),
    Template("cc0", "notice", f"CC0 1.0 {optional('Universal')}"),
    Template("all-rights-reserved", "notice", "All rights reserved."),
)
