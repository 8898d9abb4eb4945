"""Line tables, cleaning, line grammars, the source catalog and event stores."""
