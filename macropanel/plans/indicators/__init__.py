"""Country indicator jobs: releases, labelled panels, code lists and audits."""
