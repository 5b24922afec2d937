"""Check that each package layer imports only from itself or lower layers."""

import ast
from pathlib import Path

import tillbook

LAYERS = """schemas session functions storage operators models sinks sources plans streaming queries cli __main__
            llm""".split()


def test_modules_do_not_import_from_higher_layers():
    root = Path(tillbook.__file__).parent
    for file in root.rglob("*.py"):
        layer = file.relative_to(root).parts[0].removesuffix(".py")
        for node in ast.walk(ast.parse(file.read_text())):
            if isinstance(node, ast.ImportFrom) and node.module.startswith("tillbook."):
                assert LAYERS.index(node.module.split(".")[1]) <= LAYERS.index(
                    layer
                ), f"{file} imports {node.module}"
