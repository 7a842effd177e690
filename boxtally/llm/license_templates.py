"""Notice templates and phrases used to detect common licenses."""

from __future__ import annotations

from itertools import product

# Exact-match phrases that identify a license, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# License names as they appear in one-line notices, mapped to their labels.
_NAMES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "BSD License": "bsd",
    "ISC License": "isc",
    "CC0": "cc0",
    "CC BY": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "CC BY-NC": "cc-by-nc",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "CC BY-NC-ND": "cc-by-nc-nd",
    "Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
}

_OPENINGS = [
    f"{verb} {preposition}"
    for verb in ("Licensed", "Released", "Distributed")
    for preposition in ("under", "under the")
]

# Sentences from standard license texts and file headers, mapped to their labels.
_SENTENCES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU Affero General Public License as published by the Free Software Foundation": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "All rights reserved": "all-rights-reserved",
}

TEMPLATES = {
    **{f"{prefix} {name}": _NAMES[name] for name, prefix in product(_NAMES, _OPENINGS)},
    **_SENTENCES,
}
