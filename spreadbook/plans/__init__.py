"""Reports and analyses, each a declarative plan over the priced fact."""
