"""Built-in license notice templates, as ``label, text`` pairs."""

# Short phrases that identify a license family anywhere in a text.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Standard one-line notices and opening sentences of common public licenses.
NOTICES = (
    ("agpl-3.0", "GNU Affero General Public License, version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "Commons Attribution-NonCommercial 4.0"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "Commons Attribution-ShareAlike 4.0"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("gpl-2.0", "General Public License, version 2"),
    ("gpl-3.0", "General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
