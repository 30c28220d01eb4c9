"""Text templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled text that matches when enough of it and all its ``key_phrases`` are found.

    A template without key phrases is a base phrase: a licence name that must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Maps each lowercase SPDX identifier to the licence name used in short notices.
_LICENCE_NAMES = {
    "agpl-3.0": "GNU Affero General Public License, version 3",
    "apache-2.0": "Apache License, Version 2.0",
    "epl-2.0": "Eclipse Public License 2.0",
    "gfdl-1.3": "GNU Free Documentation License, Version 1.3",
    "gpl-2.0": "GNU General Public License, version 2",
    "gpl-3.0": "GNU General Public License, version 3",
    "lgpl-2.1": "GNU Lesser General Public License, version 2.1",
    "lgpl-3.0": "GNU Lesser General Public License, version 3",
    "mpl-2.0": "Mozilla Public License, v. 2.0",
    "cc0-1.0": "CC0 1.0",
    "cc-by-4.0": "CC BY 4.0",
    "cc-by-sa-4.0": "CC BY-SA 4.0",
    "cc-by-nd-4.0": "CC BY-ND 4.0",
    "cc-by-nc-4.0": "CC BY-NC 4.0",
    "cc-by-nc-sa-4.0": "CC BY-NC-SA 4.0",
    "cc-by-nc-nd-4.0": "CC BY-NC-ND 4.0",
}


def _build_gnu_header(label: str) -> Template:
    name, version = _LICENCE_NAMES[label].split(", ")
    text = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either {version} of the License"
    )
    return Template(label, text, (name, version))


# Short notices, followed by the opening words of the standard licence headers.
NOTICES = (
    *(
        Template(label, f"licensed under {name}", (name,))
        for label, name in _LICENCE_NAMES.items()
    ),
    *map(_build_gnu_header, ("agpl-3.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0")),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)

TEMPLATES = BASE_PHRASES + NOTICES
