"""Templates for common licenses: standard one-line notices and the operative clauses of the license texts."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for `license`. A match must align all `key_words`, which distinguish it from similar licenses."""

    license: str
    text: str
    key_words: str = ""


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as
    published by the Free Software Foundation, either version {version} of the License
"""
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("MIT", _MIT_GRANT),
    Template("MIT", "under the MIT License", "MIT"),
    Template("ISC", _ISC_GRANT),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT, "endorse"),
    Template("Apache-2.0", _APACHE_HEADER, "Apache 2"),
    Template("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    Template("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    Template("All-Rights-Reserved", "All rights reserved."),
    *(
        Template(
            identifier,
            wording.format(name=name, version=version),
            f"GNU {name} {version}",
        )
        for identifier, (name, version) in _GNU_LICENSES.items()
        for wording in (
            _GNU_HEADER,
            "under the GNU {name} Public License, version {version}",
        )
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            f"licensed under {name} {version}",
            f"{name.removeprefix('a ')} {version}",
        )
        for code, full_name in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"a Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
