"""Templates for the names and standard notices of common public licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text to match and its ``label``. Square brackets mark required key phrases."""

    label: str
    wording: str


# The four base licence names, matched anywhere in a document.
BASE_TEMPLATES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# Additional names and SPDX tags, followed by the opening words of each licence's notice.
FURTHER_TEMPLATES = (
    Template("agpl", "[GNU Affero General Public License]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2.0", "[Apache License, Version 2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("cc-by", "[Creative Commons Attribution]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0]"),
    Template("gfdl", "[GNU Free Documentation License]"),
    Template("gpl", "[SPDX-License-Identifier: GPL]"),
    Template("gpl-2.0", "[GNU General Public License, version 2]"),
    Template("gpl-3.0", "[GNU General Public License, version 3]"),
    Template("lgpl", "[GNU Lesser General Public License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl", "[Mozilla Public License]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote] products derived "
        "from this software without specific [prior written permission]",
    ),
    Template(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation; either [version 2] of the License",
    ),
    Template(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation, either [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted, provided that the above copyright notice and "
        "this permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction], including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "unlicense",
        "This is free and [unencumbered] software released into the [public domain]",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, [including "
        "commercial applications], and to alter it and [redistribute it freely]",
    ),
)

TEMPLATES = BASE_TEMPLATES + FURTHER_TEMPLATES
