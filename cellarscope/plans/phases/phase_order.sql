-- The seven phases, each with its place in a fermentation.
SELECT phase, place
FROM unnest(['lag', 'active_ferment', 'high_krausen', 'slowing_ferment', 'fg_stable',
             'diacetyl_rest', 'cold_crash']) WITH ORDINALITY AS phases(phase, place)
