"""Phrase and notice templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label, its text, and the minimum word-level similarity required for a match."""

    label: str
    text: str
    min_similarity: float = 1.0


# Short phrases that indicate a license family anywhere in a document.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# License names can differ by a single word, so they require an exact match.
LICENSE_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("bsd", "BSD License"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "the MIT License"),
    Template("mpl", "Mozilla Public License"),
)

# Opening sentences of standard license notices. Copies are often edited, so matching is fuzzy.
LICENSE_NOTICES = tuple(
    Template(label, text, min_similarity=0.75)
    for label, text in {
        "apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
        "gnu": "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software Foundation",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        'this software and associated documentation files (the "Software"), to deal in the '
        "Software without restriction",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, "
        "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
        "unlicense": "This is free and unencumbered software released into the public domain. "
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    }.items()
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
