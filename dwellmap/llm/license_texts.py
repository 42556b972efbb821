"""Phrase and notice templates for detecting well-known licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text for a license. A passage matches if ``1 - word edits / words`` is at least ``min_score``."""

    label: str
    text: str
    min_score: float = 1.0


BASE_PHRASES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Additional license names and terms, which must match word for word.
_NAMES = {
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
    "mpl": "Mozilla Public License",
    "cc-by-nc": "CC BY-NC",
    "cc-by-nd": "CC BY-ND",
    "cc-by-sa": "CC BY-SA",
    "cc0": "CC0 1.0",
    "reserved": "All rights reserved",
}

# Opening text of standard license notices. These are often slightly reworded, so they use fuzzy matching.
_NOTICES = {
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""",
    "apache-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    "bsd-notice": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer.""",
    "isc-notice": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    "mpl-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense-notice": """This is free and unencumbered software released into the public domain. Anyone is
        free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(Template(label, text) for label, text in _NAMES.items()),
    *(Template(label, text, min_score=0.8) for label, text in _NOTICES.items()),
)
