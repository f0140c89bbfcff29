import subprocess
import sys


def test_modules_import_without_a_session():
    subprocess.run([sys.executable, "-c", "import corpus_pipeline, assayframe.llm.queries"], check=True)
