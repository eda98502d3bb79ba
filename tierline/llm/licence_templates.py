"""Text templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text template. Square brackets mark key phrases that must match verbatim.

    A template without brackets is a *mention* and must match exactly and in full.
    """

    label: str
    wording: str

    @property
    def is_mention(self) -> bool:
        return "[" not in self.wording


# Phrases that refer to a licence or to the absence of one.
MENTIONS = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# GNU licences as (label, name, versions) and Creative Commons variants as (code, name).
_GNU = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Standard one-line notices, plus the opening sentences of licences that are quoted in full.
NOTICES = (
    Template("apache-2.0", "Licensed under the [Apache License], [Version 2.0]"),
    Template("apache-2.0", "under the [Apache License 2.0]"),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy",
    ),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification",
    ),
    Template(
        "isc",
        "[distribute this software] for any purpose [with or without fee] is hereby granted",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    *(
        Template(f"{label}-{float(version)}", wording)
        for label, name, versions in _GNU
        for version in versions
        for wording in (
            f"under the [{name}], [version {version}]",
            f"terms of the [{name}] as published by the Free Software Foundation, either [version {version}] of",
        )
    ),
    *(
        Template(f"cc-{code}-{version}", wording)
        for code, name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for wording in (
            f"under [CC {code} {version}]",
            f"under a [Creative Commons {name} {version}] License",
        )
    ),
)

TEMPLATES = (*MENTIONS, *NOTICES)
