"""Four synthetic input files, their rule files, and hand-computed expected reports for k = 3."""

TEXTS = {
    "field-notes-1.txt": "The RIVER, the river; the River's bend!\n"
    "stone-bridge 2024 3.14 1st ox\n\nbend\tstone\n",
    "log-2.txt": "River and stone... STONE? stone_wall\r\n-500 b2b didn't",
    "noise.txt": "the and 1234 ?!\n",
    "empty.txt": "",
}
RULE_FILES = {"marks": r"\p{Punct}", "stop": "the\r\nand", "bad": "("}
EXPECTED_TOP_THREE = {
    "corpus/all": ["1: stone,5", "2: river,4", "3: bend,2"],
    "group/fieldnotes1": ["1: river,3", "2: bend,2", "3: stone,2"],
    "group/log2": ["1: stone,3", "2: b2b,1", "3: didn,1"],
}
