"""Licence names and notice templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice sentence that identifies a licence.

    Notices of related licences differ by only a word or two, so a matching block must also contain
    all of ``telling_words``, regardless of its containment score.
    """

    label: str
    telling_words: str
    text: str


# Licence names, matched wherever their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences from the licences' published standard notices, plus common one-line variants.
TEMPLATES = (
    LicenseTemplate(
        "agpl", "affero", "under the terms of the GNU Affero General Public License"
    ),
    LicenseTemplate("all-rights-reserved", "", "All rights reserved."),
    LicenseTemplate(
        "apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "apache-2.0",
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "boost", "boost", "Distributed under the Boost Software License, Version 1.0."
    ),
    LicenseTemplate(
        "bsd",
        "redistribution",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "commons attribution",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    LicenseTemplate("cc-by-nc", "cc nc", "Licensed under CC BY-NC 4.0."),
    LicenseTemplate(
        "cc-by-nc",
        "noncommercial",
        "Creative Commons Attribution-NonCommercial License",
    ),
    LicenseTemplate("cc-by-nd", "cc nd", "Licensed under CC BY-ND 4.0."),
    LicenseTemplate(
        "cc-by-nd",
        "noderivatives",
        "Creative Commons Attribution-NoDerivatives License",
    ),
    LicenseTemplate("cc-by-sa", "cc sa", "Licensed under CC BY-SA 4.0."),
    LicenseTemplate(
        "cc-by-sa", "sharealike", "Creative Commons Attribution-ShareAlike License"
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "epl", "eclipse", "made available under the terms of the Eclipse Public License"
    ),
    LicenseTemplate(
        "gfdl",
        "documentation",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ),
    LicenseTemplate(
        "gpl",
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "gpl-2.0", "gnu 2", "licensed under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "gpl-3.0", "gnu 3", "licensed under the GNU General Public License, version 3"
    ),
    LicenseTemplate(
        "isc",
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "lesser", "under the terms of the GNU Lesser General Public License"
    ),
    LicenseTemplate("mit", "released mit", "Released under the MIT License."),
    LicenseTemplate(
        "mit",
        "permission",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "mpl",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
)
