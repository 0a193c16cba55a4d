"""Reference phrases and notice templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A reference ``text`` and the ``label`` of the license it identifies."""

    label: str
    text: str


# Phrases that identify a license when their words appear consecutively in a document.
LICENSE_PHRASES = (
    LicenseNotice("mit", "under the mit license"),
    LicenseNotice("apache-2", "apache license version 2"),
    LicenseNotice("cc-by-nc", "cc by nc"),
)

# Each license's standard one-line notice, and excerpts from its published text or recommended header.
LICENSE_TEMPLATES = (
    LicenseNotice(
        "agpl-3", "Licensed under the GNU Affero General Public License, version 3."
    ),
    LicenseNotice("all-rights-reserved", "All rights reserved."),
    LicenseNotice("apache-2", "Licensed under the Apache License, Version 2.0."),
    LicenseNotice(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    LicenseNotice("cc-by", "Licensed under CC BY 4.0."),
    LicenseNotice(
        "cc-by",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    LicenseNotice(
        "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    LicenseNotice("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    LicenseNotice(
        "cc-by-nd",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    LicenseNotice(
        "cc-by-sa",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    LicenseNotice(
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work.",
    ),
    LicenseNotice("gpl-2", "Licensed under the GNU General Public License, version 2."),
    LicenseNotice(
        "gpl-2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    LicenseNotice("gpl-3", "Licensed under the GNU General Public License, version 3."),
    LicenseNotice(
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseNotice(
        "lgpl-3", "Licensed under the GNU Lesser General Public License, version 3."
    ),
    LicenseNotice("mit", "Released under the terms of the MIT License."),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
