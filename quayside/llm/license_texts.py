"""Statements by which works name their licence, with the label each one gives.

A statement stands here without names, years and other parts that vary. The key phrases
are what every wording of it must hold.
"""

# (label, statement, key phrases)
STATEMENTS = [
    ("agpl", "the terms of the GNU Affero General Public License as published by the Free Software Foundation",
     ["affero general public license"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
     " http://www.apache.org/licenses/LICENSE-2.0", ["in compliance with the license", "apache org licenses license 2 0"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
     " the following conditions are met", ["redistribution and use in source and binary forms", "conditions are met"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ["creative commons attribution noncommercial"]),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", ["cc by nd"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ["creative commons attribution sharealike"]),
    ("cc0", "has waived all copyright and related or neighboring rights to this work", ["waived all copyright"]),
    ("epl", "made available under the terms of the Eclipse Public License", ["eclipse public license"]),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
     " Free Software Foundation", ["redistribute it and or modify it", "gnu general public license"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
     " granted", ["with or without fee is hereby granted"]),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     ["lesser general public license"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
     " documentation files, to deal in the Software without restriction", ["permission is hereby granted free of charge", "without restriction"]),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("public-domain", "This is free and unencumbered software released into the public domain", ["released into the public domain"]),
]

# Phrases that give a label wherever they stand.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
