"""DataFrame-in, DataFrame-out operators over keyed price series."""
