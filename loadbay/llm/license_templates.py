"""Default phrases and notice templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A sentence that identifies a license.

    Templates in a ``family`` differ by only a word or two, so only the best match labels a block.
    """

    label: str
    family: str
    text: str


# License names, matched as consecutive words anywhere in a text, mapped to their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Long and short forms of the GNU license notice.
_GNU_NOTICES = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation",
    "under the GNU {} Public License",
)
_GNU_VARIANTS = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}

# Creative Commons license labels mapped to their unabbreviated terms.
_CREATIVE_COMMONS_TERMS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Opening sentences of other common license notices.
_NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ),
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "all-rights-reserved": "All rights reserved",
}

LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(label, "gnu", notice.format(variant))
        for notice in _GNU_NOTICES
        for label, variant in _GNU_VARIANTS.items()
    ),
    *(
        LicenseTemplate(label, "cc", f"Licensed under {label}")
        for label in _CREATIVE_COMMONS_TERMS
    ),
    *(
        LicenseTemplate(
            label, "cc", f"Licensed under a Creative Commons {terms} License"
        )
        for label, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
    *(LicenseTemplate(label, label, text) for label, text in _NOTICES.items()),
    *(
        LicenseTemplate(label, label, f"under the {label} license")
        for label in ("mit", "bsd", "isc")
    ),
)
