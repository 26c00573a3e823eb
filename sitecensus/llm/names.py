"""Common given names and surnames, in English, French, German and Spanish."""

GIVEN_NAMES = frozenset("""
Adam Alan Albert Alejandro Alex Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio Arthur
Barbara Benjamin Bernard Betty Brandon Brian Camille Carlos Carmen Carol Caroline Catherine Charles Charlotte Chloé Christian Christina
Christine Christopher Claire Claudia Claus Cynthia Daniel David Deborah Dennis Diana Diego Dieter Donald Donna Dorothy Edward Elena
Elizabeth Emily Emma Eric Eva Felix Fernando Florian Francisco Frank François Françoise Franz Gabriel Gary George Gerhard Hannah Hans
Heather Heinz Helen Helga Henri Henry Isabelle Jack Jacob Jacques James Jan Jane Janet Jason Javier Jean Jeffrey Jennifer Jessica Joan
Johannes John Jonathan Jorge Joseph Joshua José Juan Judith Julia Julie Julien Jürgen Karen Karl Katharina Katherine Kathleen Kenneth Kevin
Klaus Larry Laura Laurent Léa Linda Lisa Louis Louise Lucas Lucía Luis Lukas Manuel Marc Margaret Maria Marie Marion Mark Markus Martin
Mary Matthew Matthias Max Megan Melissa Michael Michel Michelle Miguel María Monika Nancy Nathalie Nicholas Nicolas Nicole Olivia Pablo
Pamela Patricia Patrick Paul Paula Pedro Peter Petra Philip Philippe Pierre Rachel Rafael Raymond Rebecca Renate Richard Robert Roger
Ronald Rosa Ryan Sabine Samuel Sandra Sara Sarah Scott Sebastian Sharon Sophie Stefan Stephanie Stephen Steven Susan Susanne Sylvie Teresa
Thomas Timothy Ursula Victoria Vincent Virginia Walter William Wolfgang
""".split())

SURNAMES = frozenset("""
Adams Allen Álvarez Anderson Bailey Baker Bauer Becker Bell Bennett Bernard Bertrand Bonnet Braun Brooks Brown Butler Campbell Carter
Castro Clark Collins Cook Cooper Cox Cruz Davis Delgado Díaz Dubois Dupont Durand Edwards Evans Fernández Fischer Flores Foster Fournier
Garcia García Girard Gómez Gonzalez González Gray Green Gutiérrez Hall Harris Hartmann Hernández Hill Hoffmann Hofmann Howard Hughes
Jackson James Jenkins Jiménez Johnson Jones Kelly King Klein Koch Krause Krüger Lambert Lange Laurent Lee Lefebvre Leroy Lewis Long Lopez
López Martin Martinez Martínez Meier Mercier Meyer Miller Mitchell Moore Morales Moreau Morel Moreno Morgan Morris Müller Muñoz Murphy
Myers Nelson Neumann Nguyen Ortiz Parker Patel Perez Pérez Perry Peterson Petit Phillips Powell Price Ramirez Ramírez Reed Reyes Richard
Richardson Richter Rivera Robert Roberts Robinson Rodriguez Rodríguez Rogers Romero Ross Rousseau Roux Ruiz Russell Sanchez Sánchez Sanders
Schäfer Schmidt Schmitt Schmitz Schneider Scholz Schröder Schulz Schwarz Scott Simon Smith Stewart Sullivan Taylor Thomas Thompson Torres
Turner Vargas Vázquez Vincent Wagner Walker Ward Watson Weber Werner White Williams Wilson Wolf Wood Wright Young Zimmermann
""".split())
