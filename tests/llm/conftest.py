"""Lets the tests of this folder import their helper module."""

import os
import sys

sys.path.insert(0, os.path.dirname(__file__))
