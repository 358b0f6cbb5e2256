"""Notice templates used for license detection."""

# Maps the SPDX identifier of each GNU license to its (title, version).
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public", "3"),
    "GFDL-1.1": ("Free Documentation", "1.1"),
    "GFDL-1.2": ("Free Documentation", "1.2"),
    "GFDL-1.3": ("Free Documentation", "1.3"),
    "GPL-1.0": ("General Public", "1"),
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.0": ("Library General Public", "2"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
}
GNU_NOTICES = (
    "GNU {} License, version {}",
    "GNU {} License as published by the Free Software Foundation, either version {}",
)

# Pairs of license name (the SPDX identifier, if there is one) and standard notice or opening clause.
NOTICES = (
    *[
        (name, notice.format(*title))
        for name, title in GNU_LICENSES.items()
        for notice in GNU_NOTICES
    ],
    ("All-Rights-Reserved", "All rights reserved"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
SPDX_IDENTIFIERS = sorted(
    dict(NOTICES).keys() - {"All-Rights-Reserved", "BSD"}
    | {"BSD-2-Clause", "BSD-3-Clause"}
)

TEMPLATES = (
    *NOTICES,
    *[(name, f"SPDX-License-Identifier: {name}") for name in SPDX_IDENTIFIERS],
)
