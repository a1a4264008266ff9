"""Run a corpus job from the command line: ``python -m liftline.llm JOB DATA_DIR [options]``."""

from liftline import cli
from liftline.llm import jobs

OPTIONS = {
    "out_dir": cli.OPTIONS["out_dir"],
    "model_dir": {"help": "a saved main-text model to use instead of training one"},
    "tokenizer_path": {"help": "a tokenizer's JSON file (default: in $TOKENIZER_DIR)"},
    "limit": {"type": int, "help": "the most tokens that a document should have"},
    "anchors": {"help": "a SQL condition that picks the anchors among the embeddings"},
}

if __name__ == "__main__":
    cli.main(modules=[jobs], options=OPTIONS)
