"""Public licence notices and full texts, as ``(licence, text)``.

The full texts stand in ``licenses``, one file for each.
"""

import re
from importlib.resources import files

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer."""

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at"""

#: Section 13 of the AGPL, whose other terms are those of the GPL.
AGPL_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the
Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version
by providing access to the Corresponding Source from a network server at no
charge, through some standard or customary means of facilitating copying of
software. This Corresponding Source shall include the Corresponding Source for
any work covered by version 3 of the GNU General Public License that is
incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to
link or combine any covered work with a work licensed under version 3 of the GNU
General Public License into a single combined work, and to convey the resulting
work. The terms of this License will continue to apply to the part which is the
covered work, but the work with which it is combined will remain governed by
version 3 of the GNU General Public License.
"""

GNU = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
#: Licences that are named without a version.
NAMED = [("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause")]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _full_texts() -> list[tuple[str, str]]:
    folder = files("lendscope.llm") / "licenses"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    affero = re.sub(r"13\. Use with the GNU Affero.*?(?=14\. Revised)", lambda _: AGPL_SECTION, texts["GPL-3.0"], flags=re.DOTALL)
    return sorted({**texts, "AGPL-3.0": affero}.items())


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            key = f"CC-{code}-{version}"
            found.append((key, f"Licensed under CC {code} {version}."))
            found.append((key, f"This work is licensed under a Creative Commons {name} {version} {scope} License."))
        # The full text names itself so.
        found.append((f"CC-{code}-4.0", f"conditions of this Creative Commons {name} 4.0 International Public License"))
    return found


TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE_NOTICE),
    ("BSD-2-Clause", BSD_TERMS),
    ("MIT", MIT_TERMS),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", MPL_NOTICE),
    *((key, f"Released under the {name} License.") for key, name in NAMED),
    *((key, f"This work is licensed under the GNU {name}, version {version}.") for key, name, version in GNU),
    *((key, GNU_NOTICE.format(name=name, version=version)) for key, name, version in GNU),
    *_creative_commons(),
    *_full_texts(),
]
