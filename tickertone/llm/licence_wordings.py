"""Licence names and notice text used as training examples and templates for the licence scan."""

# Licence names as they appear in notices, by family.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": [
        "Apache License",
        "Apache Software License",
        "Apache License, Version 2.0",
        "Apache-2.0",
    ],
    "bsd": ["BSD License", "BSD-style license", "BSD 3-Clause", "BSD 2-Clause"],
    "cc-by": ["CC BY", "CC BY 4.0", "Creative Commons Attribution"],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"],
}

# Full sentences from each family's standard notices and licence texts.
SENTENCES = {
    "apache": ["You may not use this file except in compliance with the License."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ],
}

# Notice templates take a licence name; context templates wrap a notice in surrounding text.
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {} License.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "This file is subject to the terms of the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
CONTEXT_TEMPLATES = [
    "{}",
    "Copyright 2020 the authors. {}",
    "{} Version 3.",
    "{} See the LICENSE file.",
]

# Licences outside the built-in families, used to generate examples for the ``unknown`` class.
OTHER_NAMES = [
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License",
    "Business Source License 1.1",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "Elastic License, Version 2.0",
    "EPL-2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "ISC License",
    "Microsoft Public License",
    "ODbL",
    "Open Government Licence v3.0",
    "PostgreSQL License",
    "Python Software Foundation License",
    "Server Side Public License",
    "SIL Open Font License",
    "Vim License",
    "Zlib",
]

# Hard negatives: ordinary prose that shares vocabulary with licence notices.
NEGATIVE_EXAMPLES = [
    "",
    "She lost her driving license last year.",
    "The bar is licensed to sell wine under the new rules.",
    "A licence fee pays for public television.",
    "He studied at MIT before he joined Mozilla.",
    "Sie fährt mit dem Zug, und alle kommen mit.",
    "The Apache web server runs on GNU and BSD systems.",
    "Version 2.0 was released under pressure, and 3.0 and 4.0 followed.",
    "The general public may use the commons free of charge.",
    "This work is creative, but its attribution is disputed.",
    "All seats are reserved, and human rights are the subject of the talk.",
    "The prisoner was released under the terms of the treaty.",
    "Copyright law protects software and source code.",
    "Please CC me by email, and see the file for the terms.",
    "The GPL and the MPL are often compared.",
    "Call 1 or 2 of the 3 numbers, on 0 to 4 days.",
    "Food was distributed under the bridge and is available under the counter.",
]
