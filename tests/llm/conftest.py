import sys
from pathlib import Path

# The pipeline module stands at the top of the repository, beside the package.
sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
