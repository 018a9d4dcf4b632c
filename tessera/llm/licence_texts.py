"""Passages of public licences and of the notices that point to them, as their authors published them.

Each entry has a label, phrases that the passage must contain as they stand, and the passage.
"""

PASSAGES = [
    ("agpl", ["affero general public license"], "Licensed under the GNU Affero General Public License"),
    ("agpl", ["gnu affero general public license", "free software"], """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version."""),
    ("apache-2.0", ["apache license"], "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", ["grants to you a perpetual worldwide", "copyright license to reproduce"], """
        Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual,
        worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare
        Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such
        Derivative Works in Source or Object form."""),
    ("boost-1.0", ["obtaining a copy of the software and accompanying documentation"], """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
        distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to
        permit third-parties to whom the Software is furnished to do so"""),
    ("bsd", ["redistribution and use"], """
        Redistribution and use in source and binary forms, with or without modification, are permitted"""),
    ("bsd", ["redistributions of source code must retain"], """
        Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer."""),
    ("bsd-3-clause", ["endorse or promote products derived from this software"], """
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""),
    ("cc-by-nc", ["cc by nc"], "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", ["creative commons attribution noncommercial"], """
        This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."""),
    ("cc-by-sa", ["cc by sa"], "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", ["creative commons attribution sharealike"], """
        This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."""),
    ("gpl-2.0", ["gnu general public license", "version 2 of the license"], """
        This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version."""),
    ("gpl-3.0", ["gnu general public license version 3"], """
        This work is licensed under the GNU General Public License, version 3"""),
    ("gpl-3.0", ["gnu general public license", "version 3 of the license"], """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("isc", ["permission to use copy modify", "with or without fee is hereby granted"], """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("lgpl", ["lesser general public license"], "Licensed under the GNU Lesser General Public License"),
    ("lgpl", ["gnu lesser general public license", "free software"], """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
        (at your option) any later version."""),
    ("mit", ["mit license"], "Released under the MIT License"),
    ("mit", ["to deal in the software without restriction"], """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software."""),
    ("mpl-2.0", ["mozilla public license"], """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""),
    ("unlicense", ["released into the public domain"], """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means."""),
    ("zlib", ["the origin of this software must not be misrepresented"], """
        The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be
        appreciated but is not required."""),
]
