"""Built-in license families and synthetic labeled paragraphs generated from their notices."""

import random

from pyspark.sql import DataFrame, SparkSession

UNKNOWN = "unknown"

# Each family's commonly used names, followed by sentences from its published license notice.
TEMPLATES = {
    "Apache": (
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "MPL": (
        "Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "This work has been dedicated to the public domain by its author",
        "This is free and unencumbered software released into the public domain",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# Format strings that introduce a license name.
_PHRASINGS = (
    "{}",
    "{}.",
    "Licensed under {}.",
    "Licensed under the {}; you may not use this file except in compliance with it.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Text is available under the terms of the {}; additional terms may apply.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Copyright 2021 The Authors. {}.",
)

# Hard negatives for the unknown class: fictional licenses, and prose that shares vocabulary with real notices.
_OTHER_LICENSES = (
    "Harbour Public License, version 2.0",
    "General Research License 4.0",
    "Creative Studio License",
    "Commons Garden Agreement, version 3",
    "Universal Fleet License 1.0",
    "SPDX-License-Identifier: Harbour-2.0",
)
_PROSE_SAMPLES = (
    "She renewed her driving license in the general post office",
    "The Apache helicopter landed near the public library",
    "He studied at MIT and later wrote version 2.0 of the software",
    "Wir fahren mit dem Zug und alle kommen mit",
    "A gnu is a large antelope, and the lesser kudu is another",
    "All tables are reserved for guests with voting rights",
    "The House of Commons debated support for creative work and its attribution",
    "Send the file by mail and cc the whole team",
    "Entry is free of charge to any person, provided that permission is granted",
    "The domain of this function is the set of binary forms",
    "Mozilla released a copy of the browser for BSD in 4.0 seconds",
    "Sa maison est ouverte à tous les amis des droits de l'homme",
    "Todos los asientos están reservados para el público",
    "The 2 nd clause of the international treaty was not signed in NC",
    "Visit https://www.example.org to obtain the source and documentation files",
    "This is the author who has been dedicated to it for years",
)


def generate_catalog_examples(
    spark: SparkSession, per_family: int = 120, seed: int = 0
) -> DataFrame:
    """Generate (``text``, ``family``) examples from templates in varied contexts, plus equally many negatives."""
    rng = random.Random(seed)

    def sample_prose(min_count: int) -> list[str]:
        return [
            f"{sentence}."
            for sentence in rng.sample(
                _PROSE_SAMPLES, rng.choice((min_count, min_count, 1, 2, 6))
            )
        ]

    def make_notice(names: tuple[str, ...]) -> str:
        return " ".join(
            [
                *sample_prose(0),
                rng.choice(_PHRASINGS).format(rng.choice(names)),
                *sample_prose(0),
            ]
        )

    rows = [
        (make_notice(templates), family)
        for family, templates in TEMPLATES.items()
        for _ in range(per_family)
    ]
    rows += [
        (make_notice(_OTHER_LICENSES) if i % 2 else " ".join(sample_prose(1)), UNKNOWN)
        for i in range(len(rows))
    ]
    return spark.createDataFrame(rows, "text string, family string")
