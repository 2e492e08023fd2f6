"""Templates for license detection: short license notices and standard license texts."""

from importlib import resources
from pathlib import Path

# Common notice templates by SPDX identifier. Words in braces are required for a match, because
# they distinguish licenses whose notices are otherwise nearly identical.
_NOTICE_TEMPLATES = {
    "MIT": (
        "Released under the {MIT} License",
        "Licensed under the {MIT} License",
        "Distributed under the terms of the {MIT} License",
    ),
    "Apache-2.0": (
        "Licensed under the {Apache} License, Version {2.0}",
        "Released under the {Apache} License {2.0}",
    ),
    "BSD-2-Clause": ("Licensed under the {BSD 2-Clause} License",),
    "BSD-3-Clause": ("Licensed under the {BSD 3-Clause} License",),
    "ISC": ("Licensed under the {ISC} License",),
    "MPL-2.0": ("subject to the terms of the {Mozilla Public} License, v. {2.0}",),
    "GPL-2.0-only": ("licensed under the {GNU General Public} License, version {2}",),
    "GPL-3.0-only": ("licensed under the {GNU General Public} License, version {3}",),
    "LGPL-2.1-only": (
        "licensed under the {GNU Lesser General Public} License, version {2.1}",
    ),
    "LGPL-3.0-only": (
        "licensed under the {GNU Lesser General Public} License, version {3}",
    ),
    "AGPL-3.0-only": (
        "licensed under the {GNU Affero General Public} License, version {3}",
    ),
    "CC0-1.0": (
        "{CC0 1.0} Universal Public Domain Dedication",
        "Licensed under {CC0 1.0}",
    ),
    "LicenseRef-All-Rights-Reserved": ("{All rights reserved}",),
}

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = dict(
    BY="Attribution", NC="NonCommercial", ND="NoDerivatives", SA="ShareAlike"
)
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def build_notice_templates() -> list[tuple[str, str]]:
    """Return (license, template) pairs for all notices, including each license's SPDX tag."""
    templates_by_license = dict(_NOTICE_TEMPLATES)
    for version in ("3.0", "4.0"):
        for variant in _CC_VARIANTS:
            full_name = "-".join(_CC_CONDITIONS[code] for code in variant.split("-"))
            templates_by_license[f"CC-{variant}-{version}"] = (
                f"Licensed under {{CC {variant} {version}}}",
                f"licensed under a Creative Commons {{{full_name} {version}}} International License",
            )
    return [
        (license_id, template)
        for license_id, templates in templates_by_license.items()
        for template in (*templates, f"SPDX-License-Identifier: {{{license_id}}}")
    ]


def license_texts(folder: str | None = None) -> list[tuple[str, str]]:
    """Load (license, template) pairs from a local folder of ``<license>.txt`` files.

    Defaults to the bundled passages that common software licenses require in every copy.
    """
    source_dir = (
        Path(folder) if folder else resources.files(__package__) / "license_texts"
    )
    text_files = (
        (file.name, file) for file in source_dir.iterdir() if file.name.endswith(".txt")
    )
    return sorted(
        (name.removesuffix(".txt"), file.read_text("utf-8"))
        for name, file in text_files
    )
