"""Signature rules for licence notices, in order of priority.

A rule is a line of label, keyword and pattern. Patterns are regular expressions over lower-case words with one
space between them, where any punctuation counts as a space: "GPL-3.0" reads "gpl 3 0". A rule is tried only in
texts that hold its keyword as a word. Of two detections, one of an earlier rule covers a later one that lies
inside it. Each section has the confidence of its rules.
"""

FULL_TEXTS = """
0bsd            fee           permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
isc             fee           permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
isc             fee           permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that
mit             sublicense    permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit             merge         to use copy modify merge publish distribute sublicense and or sell copies of the software
mit-0           sublicense    merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
boost-1.0       executable    to use reproduce display distribute execute and transmit the software and to prepare derivative works
bsd-4-clause    advertising   all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause    endorse       neither the names? of (?:\\S+ ){1,12}may be used to endorse or promote products derived from this software
bsd-2-clause    redistributions  redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
bsd             redistributions  redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
zlib            altered       altered source versions must be plainly marked as such and must not be misrepresented as being the original software
libpng          altered       altered source versions must be plainly marked as such and must not be misrepresented as being the original source
unlicense       unencumbered  this is free and unencumbered software released into the public domain
wtfpl           fuck          you just do what the fuck you want to
curl            fee           permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
ncsa            sublicense    permission is hereby granted free of charge (?:\\S+ ){1,30}to deal with the software without restriction
postgresql      fee           permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd            fee           permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
apache-2.0      contributor   each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
apache-2.0      limitations   see the license for the specific language governing permissions and limitations under the license
apache-1.1      redistribution  the end user documentation included with the redistribution if any must include the following acknowledgment
gpl-3.0         copyleft      the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0         freedom       the licenses for most software are designed to take away your freedom to share and change it
agpl-3.0        copyleft      the gnu affero general public license is a free copyleft license for software
lgpl-3.0        incorporates  this version of the gnu lesser general public license incorporates the terms and conditions of version 3
lgpl-2.1        successor     this is the first released version of the lesser gpl
gfdl            invariant     with no invariant sections no front cover texts and no back cover texts
mpl-2.0         obtain        if a copy of the mpl was not distributed with this file you can obtain one at
mpl-1.1         basis         software distributed under the license is distributed on an as is basis without warranty of any kind either express or implied see the license for the specific language governing rights
epl-2.0         accompanying  this program and the accompanying materials are made available under the terms of the eclipse public license (?:v |version )?2 0
epl-1.0         accompanying  this program and the accompanying materials are made available under the terms of the eclipse public license (?:v |version )?1 0
cc0-1.0         waive         hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
artistic-2.0    verbatim      you are always permitted to make arrangements wholly outside of this license directly with the copyright holder
ofl-1.1         font          the fonts including any derivative works can be bundled embedded redistributed and or sold with any software
openssl         toolkit       this product includes software developed by the openssl project for use in the openssl toolkit
ruby            nonstandard   place your modifications in the public domain or otherwise make them freely available
json            evil          the software shall be used for good not evil
beerware        beer          if we meet some day and you think this stuff is worth it you can buy me a beer
commons-clause  sell          the grant of rights under the license will not include and the license does not grant to you the right to sell the software
proprietary     confidential  this software is the confidential and proprietary information of
"""

TAGS_AND_ADDRESSES = """
agpl-3.0        spdx          spdx license identifier agpl 3 0
lgpl-2.1        spdx          spdx license identifier lgpl 2 1
lgpl-3.0        spdx          spdx license identifier lgpl 3 0
gpl-2.0         spdx          spdx license identifier gpl 2 0
gpl-3.0         spdx          spdx license identifier gpl 3 0
apache-2.0      spdx          spdx license identifier apache 2 0
mit-0           spdx          spdx license identifier mit 0
mit             spdx          spdx license identifier mit
0bsd            spdx          spdx license identifier 0bsd
bsd-2-clause    spdx          spdx license identifier bsd 2 clause
bsd-3-clause    spdx          spdx license identifier bsd 3 clause
bsd-4-clause    spdx          spdx license identifier bsd 4 clause
isc             spdx          spdx license identifier isc
zlib            spdx          spdx license identifier zlib
mpl-2.0         spdx          spdx license identifier mpl 2 0
mpl-1.1         spdx          spdx license identifier mpl 1 1
epl-2.0         spdx          spdx license identifier epl 2 0
epl-1.0         spdx          spdx license identifier epl 1 0
eupl-1.2        spdx          spdx license identifier eupl 1 2
cddl-1.0        spdx          spdx license identifier cddl 1 0
boost-1.0       spdx          spdx license identifier bsl 1 0
unlicense       spdx          spdx license identifier unlicense
cc0-1.0         spdx          spdx license identifier cc0 1 0
cc-by-4.0       spdx          spdx license identifier cc by 4 0
cc-by-sa-4.0    spdx          spdx license identifier cc by sa 4 0
artistic-2.0    spdx          spdx license identifier artistic 2 0
ofl-1.1         spdx          spdx license identifier ofl 1 1
other-license   spdx          spdx license identifier \\S+
cc-by-nc-nd-4.0 creativecommons  creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 creativecommons  creativecommons org licenses by nc nd 3 0
cc-by-nc-sa-4.0 creativecommons  creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 creativecommons  creativecommons org licenses by nc sa 3 0
cc-by-nc-4.0    creativecommons  creativecommons org licenses by nc 4 0
cc-by-nc-3.0    creativecommons  creativecommons org licenses by nc 3 0
cc-by-nd-4.0    creativecommons  creativecommons org licenses by nd 4 0
cc-by-nd-3.0    creativecommons  creativecommons org licenses by nd 3 0
cc-by-sa-4.0    creativecommons  creativecommons org licenses by sa 4 0
cc-by-sa-3.0    creativecommons  creativecommons org licenses by sa 3 0
cc-by-sa-2.5    creativecommons  creativecommons org licenses by sa 2 5
cc-by-4.0       creativecommons  creativecommons org licenses by 4 0
cc-by-3.0       creativecommons  creativecommons org licenses by 3 0
cc-by-2.0       creativecommons  creativecommons org licenses by 2 0
cc0-1.0         creativecommons  creativecommons org publicdomain zero 1 0
public-domain   creativecommons  creativecommons org publicdomain mark 1 0
apache-2.0      apache        apache org licenses license 2 0
apache-1.1      apache        apache org licenses license 1 1
agpl-3.0        gnu           gnu org licenses agpl(?: 3 0)?
lgpl-2.1        gnu           gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0        gnu           gnu org licenses lgpl(?: 3 0)?
gpl-2.0         gnu           gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0         gnu           gnu org licenses gpl 3 0
gpl             gnu           gnu org licenses(?: gpl)?
gfdl            gnu           gnu org licenses fdl
mpl-2.0         mozilla       mozilla org mpl 2 0
mpl-1.1         mozilla       mozilla org mpl(?: mpl)? 1 1
mit             opensource    opensource org licenses? mit
bsd-2-clause    opensource    opensource org licenses? bsd 2 clause
bsd-3-clause    opensource    opensource org licenses? bsd 3 clause
isc             opensource    opensource org licenses? isc
apache-2.0      opensource    opensource org licenses? apache 2 0
epl-1.0         eclipse       eclipse org legal epl v10
epl-2.0         eclipse       eclipse org legal epl (?:v20|2 0)
boost-1.0       boost         boost org license 1 0
unlicense       unlicense     unlicense org
wtfpl           wtfpl         wtfpl net
ofl-1.1         sil           scripts sil org ofl
odbl-1.0        opendatacommons  opendatacommons org licenses odbl
odc-by-1.0      opendatacommons  opendatacommons org licenses by
pddl-1.0        opendatacommons  opendatacommons org licenses pddl
"""

NAMES_WITH_VERSION = """
agpl-3.0        affero        gnu affero general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?3
lgpl-2.0        library       gnu library general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?2
lgpl-2.1        lesser        gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?2 1
lgpl-3.0        lesser        gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?3
gpl-1.0         gnu           gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )1
gpl-2.0         gnu           gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?2
gpl-3.0         gnu           gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?3
gpl-2.0         gplv2         gplv2
gpl-3.0         gplv3         gplv3
gpl-2.0         gpl           gpl (?:license )?(?:version |v )?2(?: 0)?
gpl-3.0         gpl           gpl (?:license )?(?:version |v )?3(?: 0)?
lgpl-2.1        lgplv2        lgplv2(?: 1)?
lgpl-3.0        lgplv3        lgplv3
lgpl-2.1        lgpl          lgpl (?:version |v )?2 1
lgpl-3.0        lgpl          lgpl (?:version |v )?3
agpl-3.0        agplv3        agplv3
agpl-3.0        agpl          agpl (?:version |v )?3
gfdl-1.3        documentation gnu free documentation license (?:version )?1 3
gfdl-1.2        documentation gnu free documentation license (?:version )?1 2
apache-2.0      apache        apache (?:software )?license (?:version |v )?2(?: 0)?
apache-2.0      apache        apache 2(?: 0)?(?: license)?
apache-1.1      apache        apache (?:software )?license (?:version |v )?1 1
apache-1.0      apache        apache (?:software )?license (?:version |v )?1 0
mpl-2.0         mozilla       mozilla public license (?:version |v )?2(?: 0)?
mpl-1.1         mozilla       mozilla public license (?:version |v )?1 1
mpl-1.0         mozilla       mozilla public license (?:version |v )?1 0
epl-2.0         eclipse       eclipse public license (?:version |v )?2(?: 0)?
epl-1.0         eclipse       eclipse public license (?:version |v )?1(?: 0)?
eupl-1.2        european      european union public licen[cs]e (?:version |v )?1 2
eupl-1.1        european      european union public licen[cs]e (?:version |v )?1 1
cddl-1.1        distribution  common development and distribution license (?:cddl )?(?:version |v )?1 1
cddl-1.0        distribution  common development and distribution license (?:cddl )?(?:version |v )?1 0
cpl-1.0         common        common public license (?:version |v )?1 0
boost-1.0       boost         boost software license (?:version |v )?1 0
artistic-2.0    artistic      artistic license (?:version |v )?2(?: 0)?
artistic-1.0    artistic      artistic license (?:version |v )?1(?: 0)?
ofl-1.1         sil           sil open font license (?:version |v )?1 1
afl-3.0         academic      academic free license (?:version |v )?3 0
osl-3.0         osl           open software license (?:version |v )?3 0
zpl-2.1         zope          zope public license (?:version |v )?2 1
php-3.01        php           php license (?:version |v )?3 01
python-2.0      python        python software foundation license (?:version |v )?2
lppl-1.3c       latex         latex project public license (?:version |v )?1 3c
qpl-1.0         qt            q public license (?:version |v )?1 0
bsl-1.1         business      business source license (?:version |v )?1 1
sspl-1.0        server        server side public license (?:version |v )?1
elastic-2.0     elastic       elastic license (?:version |v )?2(?: 0)?
mulan-2.0       mulan         mulan (?:permissive software license|psl) (?:version |v )?2
bsd-4-clause    bsd           (?:4|four) clause bsd|original bsd license|bsd 4 clause
bsd-3-clause    bsd           (?:3|three) clause bsd|(?:new|modified|revised) bsd license|bsd 3 clause
bsd-2-clause    bsd           (?:2|two) clause bsd|(?:simplified|freebsd) bsd license|bsd 2 clause
cc-by-nc-nd-4.0 nd            (?:cc|creative commons) by nc nd 4 0
cc-by-nc-nd-3.0 nd            (?:cc|creative commons) by nc nd 3 0
cc-by-nc-sa-4.0 nc            (?:cc|creative commons) by nc sa 4 0
cc-by-nc-sa-3.0 nc            (?:cc|creative commons) by nc sa 3 0
cc-by-nc-4.0    nc            (?:cc|creative commons) by nc 4 0
cc-by-nc-3.0    nc            (?:cc|creative commons) by nc 3 0
cc-by-nc-2.0    nc            (?:cc|creative commons) by nc 2 0
cc-by-nd-4.0    nd            (?:cc|creative commons) by nd 4 0
cc-by-nd-3.0    nd            (?:cc|creative commons) by nd 3 0
cc-by-sa-4.0    sa            (?:cc|creative commons) by sa 4 0
cc-by-sa-3.0    sa            (?:cc|creative commons) by sa 3 0
cc-by-sa-2.5    sa            (?:cc|creative commons) by sa 2 5
cc-by-4.0       by            (?:cc|creative commons) by 4 0
cc-by-3.0       by            (?:cc|creative commons) by 3 0
cc-by-2.0       by            (?:cc|creative commons) by 2 0
cc-by-nc-nd-4.0 noderivatives creative commons attribution noncommercial noderivatives 4 0
cc-by-nc-sa-4.0 sharealike    creative commons attribution noncommercial sharealike 4 0
cc-by-nc-4.0    noncommercial creative commons attribution non ?commercial 4 0
cc-by-nd-4.0    noderivatives creative commons attribution noderivatives 4 0
cc-by-sa-4.0    attribution   creative commons attribution share ?alike 4 0
cc-by-sa-3.0    attribution   creative commons attribution share ?alike 3 0
cc-by-4.0       attribution   creative commons attribution 4 0
cc-by-3.0       attribution   creative commons attribution 3 0
cc0-1.0         cc0           cc0(?: 1 0)?
odbl-1.0        database      open (?:data commons open )?database license(?: odbl)?(?: (?:version |v )?1 0)?
"""

NAMES = """
agpl            affero        gnu affero general public license
lgpl            lesser        gnu lesser general public license
lgpl            library       gnu library general public license
gpl             gnu           gnu general public license|gnu gpl
gpl             gpl           (?:under|license|terms of)(?: the)? gpl|gpl licensed?
lgpl            lgpl          lgpl
agpl            agpl          agpl
gfdl            documentation gnu free documentation license
apache          apache        apache (?:software |public )?licensed?|apache style license
mit             mit           mit (?:x11 )?licensed?|mit style license|licensed under (?:the )?mit|x11 license
mit             expat         expat license
bsd             bsd           bsd (?:style )?licensed?|licensed under (?:the )?bsd
isc             isc           isc licensed?
zlib            zlib          zlib(?: libpng)? license
mpl             mozilla       mozilla public license
epl             eclipse       eclipse public license
eupl            european      european union public licen[cs]e
cddl            cddl          cddl
cpl             common        common public license
artistic        artistic      artistic license
perl            perl          same terms as perl itself
python          python        python (?:software foundation )?license
php             php           php license
ruby            ruby          ruby license
ofl             font          open font license
postgresql      postgresql    postgresql licen[cs]e
openssl         openssl       openssl license
unlicense       unlicense     the unlicense|released under (?:the )?unlicense
wtfpl           wtfpl         wtfpl
sspl            server        server side public license
bsl             business      business source license
elastic         elastic       elastic license
commons-clause  commons       commons clause
cc-by-nc-nd     nd            (?:cc|creative commons) by nc nd
cc-by-nc-sa     nc            (?:cc|creative commons) by nc sa
cc-by-nc        nc            (?:cc|creative commons) by nc
cc-by-nd        nd            (?:cc|creative commons) by nd
cc-by-sa        sa            (?:cc|creative commons) by sa
cc-by           by            (?:cc|creative commons) by
cc-by-nc        noncommercial creative commons attribution non ?commercial
cc-by-sa        attribution   creative commons attribution share ?alike
cc-by           attribution   creative commons attribution
cc              commons       creative commons(?: license| licence)
public-domain   domain        (?:released|placed|dedicated)(?: in)?to the public domain|in the public domain|public domain dedication
proprietary     proprietary   proprietary (?:software )?license|proprietary and confidential
all-rights-reserved  reserved  all rights reserved
"""

#: Confidence and rules of each section, the first with the highest priority.
SECTIONS = [(1.0, FULL_TEXTS), (0.95, TAGS_AND_ADDRESSES), (0.9, NAMES_WITH_VERSION), (0.7, NAMES)]
