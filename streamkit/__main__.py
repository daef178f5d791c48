"""``python -m streamkit`` runs the command-line job runner."""

import sys

from streamkit.cli import main

sys.exit(main())
